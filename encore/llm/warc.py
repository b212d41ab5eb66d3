"""Web archives of pages, and a globally ordered index of their captures.

Records are written by Spark's text writer, so archives can lie in any store that
Spark writes to.  Each archive read back gives a run of captures sorted by URL key
and time.  The runs are cut at common key bounds, and each task merges its slices of
all runs with a loser tree, so that the parts in a row are one ordered history.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.checkpoints import materialize

LEAST_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 20_000
CAPTURES_PER_MERGE = 200_000

#: Seconds from 1970 that a time in nanoseconds can hold.
MOST_SECONDS = (2 ** 63 - 1) // 10 ** 9
CAPTURE = ("url_key string, captured_at timestamp, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, place long")
_COLUMNS = [field.split()[0] for field in CAPTURE.split(", ")]
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record(captured_at: Column) -> Column:
    """A whole record but for the two line ends that close it."""
    def named(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(_HTTP), F.col("html")))
    number = F.col("page_id").cast("string")
    return F.concat(
        F.lit("WARC/1.1\r\n"), named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        named("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(number, F.lit("")), F.lit(">"))),
        named("WARC-Date", F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            named("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            named("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
            named("X-Payload-Length", F.octet_length("html").cast("string")))).otherwise(F.lit("")),
        named("Content-Type", F.lit("application/http;msgtype=response")),
        named("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, folder: str, time_column: str | None = None, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> None:
    """Write one record per row to gzipped archives in ``folder`` (a new one).

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with the largest id is a
    response, and the others revisit it.  Null html is an empty payload.  Without a time
    column, a page's id in seconds stands for its time, as ids are given in order of capture; it
    starts again from 1970 in 2262, where times in nanoseconds end."""
    seconds = F.pmod(F.coalesce(F.col(id_column).cast("long"), F.lit(0)), F.lit(MOST_SECONDS))
    time = F.col(time_column) if time_column else F.timestamp_seconds(seconds)
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(html_column, F.lit("")).alias("html"), time.alias("captured_at"))
    digest = F.sha1("html")
    shared = materialize(rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy(digest.alias("shared"))
                         .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.withColumn("digest", digest)
    records = rows.join(shared, F.col("digest") == F.col("shared"), "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")))
    (records.select(_record(F.col("captured_at")).alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def url_key(url: str) -> str:
    """The host's parts from the last to the first, then path and query: pages of a site sort together."""
    host, _, path = url.partition("//")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")/" + path


def read_archive(content: bytes) -> Iterator[dict[str, str | bytes]]:
    """The records of a gzipped archive: named fields in lower case, and ``block``."""
    with gzip.open(io.BytesIO(content)) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"a record was expected, not {version[:40]!r}")
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name.lower()] = value
            fields["block"] = stream.read(int(fields["content-length"]))
            stream.read(4)
            yield fields


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _capture(fields: dict, archive: str) -> list:
    payload = fields["block"].partition(b"\r\n\r\n")[2]
    digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), fields.get("x-payload-length")
    if size is None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} in {archive} isn't what was written")
    return [url_key(fields["warc-target-uri"]), pd.Timestamp(fields["warc-date"]).tz_localize(None), _number(fields["warc-record-id"]),
            len(payload) if size is None else int(size), digest, fields["warc-type"], _number(fields.get("warc-refers-to")), archive]


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2]


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so
    the next capture costs one match per level."""
    end = (1,)
    heads = [next(run, None) for run in runs]
    keys = [end if head is None else (0, _order(head)) for head in heads]
    size = len(runs)
    losers = [-1] * size

    def play(run: int) -> int:
        """Take ``run`` up the tree; the winner of the last match comes back, or -1 while the tree fills."""
        node = (run + size) // 2
        while node:
            if losers[node] == -1 and not full:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    full = False
    winner = 0 if size else -1
    for run in range(size):
        winner = play(run)
    full = True
    while size and keys[winner] != end:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = end if heads[winner] is None else (0, _order(heads[winner]))
        winner = play(winner)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the archives of ``folder``, ordered over all parts by URL key, time and id."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive = path.rsplit("/", 1)[-1]
                run = sorted((_capture(fields, archive) for fields in read_archive(content)), key=_order)
                yield _frame([(*capture, place) for place, capture in enumerate(run)])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    runs = materialize(archives.mapInPandas(index, CAPTURE))
    parts = runs.count() // CAPTURES_PER_MERGE + 1
    slices = runs.repartitionByRange(parts, "url_key", "captured_at", "page_id").sortWithinPartitions("archive", "place")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[tuple]] = {}
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for capture in batch.itertuples(index=False, name=None):
                held.setdefault(capture[7], []).append(capture)
        merged = merge_runs([iter(run) for run in held.values()])
        while rows := [capture for _, capture in zip(range(10_000), merged)]:
            yield _frame(rows)

    return slices.mapInPandas(merge, CAPTURE)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})
