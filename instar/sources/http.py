"""Per-worker HTTP client with rate limiting, timeouts and retries."""

import http.client
import math
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Protocol
from urllib.parse import SplitResult, urljoin, urlsplit, urlunsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from instar.functions.http import MAX_RETRIES, TRANSIENT_STATUSES

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REDIRECTS = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 10

Reply = tuple[int | None, str | None]


class Clock(Protocol):
    """The subset of the `time` module used for rate limiting."""

    def time(self) -> float: ...

    def sleep(self, seconds: float) -> None: ...


@dataclass(frozen=True)
class CrawlPolicy:
    """Rate limit and retry settings for a crawl. Durations are in seconds; `interval` applies across all workers."""

    page_size: int = 100
    interval: float = 0.3
    timeout: float = 10.0
    retries: int = MAX_RETRIES
    first_backoff: float = 1.5
    workers: int = 8
    clock: Clock = time


class Session(Protocol):
    """A single worker's connection to the source."""

    def send(self, request: Any, attempt: int, timeout: float) -> Reply:
        """Send one request and return (status, body). The status is None on a network error."""

    def close(self) -> None: ...


class Source(Protocol):
    """A paginated listing with one document per id. Spark builds the requests, and executors send them."""

    def page_requests(self, pages_df: DataFrame, page_size: int) -> DataFrame:
        """Add a `request` column to rows of (run_id, page_no)."""

    def detail_requests(self, ids_df: DataFrame) -> DataFrame:
        """Add a `request` column to rows of (run_id, entity_id)."""

    def connect(self) -> Session:
        """Open a session for one worker. Runs on an executor."""


@dataclass(frozen=True)
class HttpSource:
    """A source that serves listing pages at `<url>?page=N&pageSize=M` and documents at `<url>/<id>`."""

    url: str

    def page_requests(self, pages_df: DataFrame, page_size: int) -> DataFrame:
        page_url = concat(
            lit(f"{self.url}?page="), "page_no", lit(f"&pageSize={page_size}")
        )
        return pages_df.withColumn("request", page_url)

    def detail_requests(self, ids_df: DataFrame) -> DataFrame:
        return ids_df.withColumn("request", concat(lit(f"{self.url}/"), "entity_id"))

    def connect(self) -> Session:
        return HttpSession()


class HttpSession:
    """Reuses one persistent connection per host and follows redirects."""

    def __init__(self):
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def send(self, request: str, attempt: int, timeout: float) -> Reply:
        try:
            for _ in range(MAX_REDIRECTS + 1):
                response = self._get(urlsplit(request), timeout)
                body = response.read().decode("utf-8", errors="replace")
                if response.status not in REDIRECTS or not response.getheader(
                    "Location"
                ):
                    break
                request = urljoin(request, response.getheader("Location"))
        except (OSError, http.client.HTTPException):
            self.close()
            return None, None
        return response.status, body

    def close(self) -> None:
        while self._connections:
            self._connections.popitem()[1].close()

    def _get(self, url: SplitResult, timeout: float) -> http.client.HTTPResponse:
        """Send a GET request, reconnecting if the server has closed the cached connection while it was idle."""
        host = url.scheme, url.netloc
        if host in self._connections:
            try:
                return _send_request(self._connections[host], url)
            except ConnectionError:
                self._connections.pop(host).close()
        connection_cls = (
            http.client.HTTPSConnection
            if url.scheme == "https"
            else http.client.HTTPConnection
        )
        self._connections[host] = connection_cls(url.netloc, timeout=timeout)
        return _send_request(self._connections[host], url)


def _send_request(
    connection: http.client.HTTPConnection, url: SplitResult
) -> http.client.HTTPResponse:
    target = urlunsplit(("", "", url.path or "/", url.query, ""))
    connection.request(
        "GET", target, headers={"Accept": "application/json", "User-Agent": "instar"}
    )
    return connection.getresponse()


class RateLimitedClient:
    """Sends one worker's requests under a global rate limit.

    Time is divided into slots of one interval, assigned round-robin: worker w of n uses every n-th slot,
    starting at slot w. This spaces requests one interval apart overall without coordination between workers,
    subject to clock skew.
    """

    def __init__(self, session: Session, policy: CrawlPolicy, worker: int):
        self._session = session
        self._policy = policy
        self._worker = worker
        self._last_turn = -math.inf

    def attempts(self, request: Any) -> Iterator[dict]:
        """Send a request and yield each attempt, retrying transient errors with exponential backoff."""
        policy = self._policy
        for attempt in range(1, policy.retries + 2):
            self._wait_for_turn()
            status, body = self._session.send(request, attempt, policy.timeout)
            is_final = attempt > policy.retries or not (
                status is None or status in TRANSIENT_STATUSES
            )
            yield {
                "attempt": attempt,
                "status": status,
                "body": body,
                "seconds": policy.clock.time(),
                "is_final": is_final,
            }
            if is_final:
                return
            policy.clock.sleep(policy.first_backoff * 2 ** (attempt - 1))

    def _wait_for_turn(self) -> None:
        policy = self._policy
        if policy.interval > 0:
            now = policy.clock.time()
            next_turn = math.ceil(
                (now / policy.interval - self._worker) / policy.workers
            )
            self._last_turn = max(next_turn, self._last_turn + 1)
            slot = self._last_turn * policy.workers + self._worker
            policy.clock.sleep(max(0.0, slot * policy.interval - now))
