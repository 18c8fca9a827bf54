"""Bronze, silver and gold jobs for catalogs of JSON entities linked in multi-stage evolution chains."""
