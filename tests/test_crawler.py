"""Test the crawler with a scripted source and a virtual clock, without network access."""

import http.client
import sys
import uuid
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark import cloudpickle

from instar.plans.ingest import run_ingest
from instar.sinks.bronze import BronzeTables
from instar.sources.crawler import PREFETCH_PAGES, crawl
from instar.sources.http import RateLimitedClient, CrawlPolicy, HttpSource
from tests import helpers
from tests.helpers import to_multiset, document, make_listing_page, to_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(helpers)

URL = "https://source.example/entity"


@dataclass
class VirtualClock:
    now: float = 0.0

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@dataclass(frozen=True)
class ScriptedSource(HttpSource):
    """Fake source listing IDs from 0. ID 1 succeeds on the third attempt, ID 2 returns 404 and ID 3 never responds."""

    size: int = 0
    claimed_pages: int = 1

    def connect(self):
        return SimpleNamespace(send=self.send, close=lambda: None)

    def send(self, request, attempt, timeout):
        if query := parse_qs(urlparse(request).query):
            page = int(query["page"][0])
            page_size = int(query["pageSize"][0])
            ids = range(self.size)[page * page_size :][:page_size]
            return (
                (503, "busy")
                if (page, attempt) == (1, 1)
                else (200, make_listing_page(ids, self.claimed_pages))
            )
        entity_id = int(request.rsplit("/")[-1])
        error_responses = {
            1: (429, "slow down") if attempt < 3 else None,
            2: (404, "gone"),
            3: (None, None),
        }
        return error_responses.get(entity_id) or (200, document(entity_id))


def crawl_once(spark, source, **policy_kwargs):
    return crawl(
        spark.range(1).toDF("run_id"),
        source,
        CrawlPolicy(workers=3, clock=VirtualClock(), **policy_kwargs),
    )


def test_crawl_respects_global_rate_limit_and_feeds_ingest(spark, tmp_path):
    result = crawl_once(spark, ScriptedSource(URL, size=250, claimed_pages=3))
    assert to_multiset(result.listing_pages.select("page_no", "status")) == to_multiset(
        [(0, 200), (1, 200), (2, 200)]
    )
    fetch_times = sorted(
        row[0] for row in to_tuples(result.detail_responses.select("fetched_at"))
    )
    assert len(fetch_times) == 250 + 2 + 5
    assert min(
        (later - earlier).total_seconds() for earlier, later in pairwise(fetch_times)
    ) == pytest.approx(0.3, abs=1e-5)

    result.append_to(str(tmp_path / "source"))
    report = run_ingest(spark, str(tmp_path / "source"), str(tmp_path / "bronze"))
    assert (report.failed_runs, report.loaded_documents) == (0, 248)
    failures_df = (
        BronzeTables(spark, str(tmp_path / "bronze"))
        .fetch_failures.read()
        .select("entity_id", "outcome")
    )
    assert to_multiset(failures_df) == to_multiset(
        [(2, "http_error"), (3, "exhausted")]
    )


def test_inflated_page_count_fetches_all_ids_with_bounded_requests(spark):
    result = crawl_once(
        spark, ScriptedSource(URL, size=100, claimed_pages=10**12), page_size=1
    )
    assert result.listing_pages.count() <= 2 * 100 + PREFETCH_PAGES
    assert {
        row[0] for row in to_tuples(result.detail_responses.select("entity_id"))
    } == set(range(100))


def test_exponential_backoff_stops_after_five_retries():
    client = RateLimitedClient(
        ScriptedSource(URL), CrawlPolicy(interval=0, clock=VirtualClock()), worker=0
    )
    attempts = list(client.attempts(f"{URL}/3"))
    assert [
        later["seconds"] - earlier["seconds"] for earlier, later in pairwise(attempts)
    ] == [1.5, 3, 6, 12, 24]
    assert [attempt["is_final"] for attempt in attempts] == [False] * 5 + [True]
    assert len(list(client.attempts(f"{URL}/2"))) == 1


@pytest.fixture
def transport(monkeypatch):
    """Patch HTTPSConnection with a fake that opens no socket and returns or raises each item of `answers` in order."""
    state = SimpleNamespace(answers=[], hosts=[], targets=[], closed=0)

    class Connection:
        def __init__(self, host, timeout):
            state.hosts.append((host, timeout))

        def request(self, method, target, headers):
            state.targets.append(target)

        def getresponse(self):
            if isinstance(response := state.answers.pop(0), Exception):
                raise response
            status, body, *headers = response
            return SimpleNamespace(
                status=status, read=body.encode, getheader=dict(headers).get
            )

        def close(self):
            state.closed += 1

    monkeypatch.setattr(http.client, "HTTPSConnection", Connection)
    return state


@pytest.mark.parametrize(
    ("answer", "reply"),
    [
        ((200, "é"), (200, "é")),
        ((404, "gone"), (404, "gone")),
        (ConnectionRefusedError(), (None, None)),
        (http.client.BadStatusLine(""), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_send_maps_responses_and_errors_to_status_and_body(transport, answer, reply):
    transport.answers = [answer]
    assert HttpSource(URL).connect().send(f"{URL}/1", 1, CrawlPolicy().timeout) == reply
    assert (transport.hosts, transport.targets) == (
        [("source.example", 10)],
        ["/entity/1"],
    )


def test_session_reuses_connection_across_redirects_and_reconnects_after_reset(
    transport,
):
    redirect = (302, "", ("Location", "/moved?to=2"))
    transport.answers = [
        (200, "a"),
        redirect,
        (200, "b"),
        ConnectionResetError(),
        (200, "c"),
    ]
    session = HttpSource(URL).connect()
    assert [session.send(f"{URL}/{n}", 1, 10)[1] for n in (1, 2)] == ["a", "b"]
    assert len(transport.hosts) == 1 and transport.targets[-1] == "/moved?to=2"
    assert session.send(f"{URL}/3", 1, 10) == (200, "c")
    session.close()
    assert len(transport.hosts) == transport.closed == 2


def test_each_worker_uses_a_single_session(spark):
    class NamingSource(ScriptedSource):
        def connect(self):
            session_id = uuid.uuid4().hex

            def send(request, attempt, timeout):
                return (
                    self.send(request, attempt, timeout)
                    if "?" in request
                    else (200, session_id)
                )

            return SimpleNamespace(send=send, close=lambda: None)

    result = crawl_once(spark, NamingSource(URL, size=60))
    assert len(to_multiset(result.detail_responses.select("body"))) == 3
