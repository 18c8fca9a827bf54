"""Size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from instar.llm.batches import text_or_empty
from instar.operators.skew import join_lookup, materialize_lookup
from instar.runtime.scratch import materialize


def balanced_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return (doc_id, label, text) for up to `max_rows` ids sampled from `labels`, which has an id and a label column.

    Each label gets a roughly equal share, or all its rows if it has fewer. Sampling hashes the id, so it is
    independent of row order and partitioning, and only the sampled texts are shuffled. Null ids and labels are
    dropped. An id with multiple labels or texts gets its maximum sampled label and its maximum text.
    """
    valid_labels = labels.toDF("doc_id", "label").dropna()
    with_counts = join_lookup(
        valid_labels,
        materialize_lookup(valid_labels.groupBy("label").count()),
        ["label"],
    ).distinct()
    sampling_key = expr("(xxhash64(doc_id) / pow(2, 64) + 0.5) * count")
    sampled = with_counts.orderBy(sampling_key, "doc_id", "label").limit(max_rows)
    sampled_labels = broadcast(
        sampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = docs.select("doc_id", text_or_empty()).join(sampled_labels, "doc_id")
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
