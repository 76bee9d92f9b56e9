"""Web archives: writing and reading WARC files, and a merged index of their captures.

A WARC file is a run of records, each with its own header. Pages whose
content is already stored are kept as revisit records that refer to the
stored one. Reading gives one index row per record, and the index of many
archives is merged into capture histories: ordered by URL key, then time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Scratch, text_or_empty

MIN_SHARED_BYTES = 1000
RECORDS_PER_FILE = 1000
LARGE_PAGE = 1 << 20  # characters from which pages go into files of few records
LARGE_RECORDS_PER_FILE = 10
ROWS_PER_RANGE = 200_000
BREAK = "\r\n"
RECORD_END = BREAK + BREAK
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("page_id long, url string, url_key string, captured_at string, record_type string, payload_digest string, "
           "payload_bytes long, refers_to long, archive string, offset long")
CAPTURE_COLUMNS = [column.split()[0] for column in CAPTURE.split(", ")]
CAPTURE_ORDER = ["url_key", "captured_at", "page_id", "archive", "offset"]


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from the top down, then path and query, without scheme and ``www``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:  # not a URL that can be taken apart
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def _lines(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK)) for name, value in fields])


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``, ``captured_at``).

    The payload is the html in UTF-8, empty for null. Of records with equal
    payloads of at least 1000 bytes, that with the largest ``page_id`` stores
    it and the others are revisits; smaller ones are all stored. A null URL
    is written as an empty one. Rows that repeat a ``page_id`` repeat its
    record, and rows without one have none. Large pages share a file with few
    others, so that files stay small enough to be read as a whole.
    """
    payload = text_or_empty("html")
    # A landed table has a known size: while it is small, Spark sends it to the pages instead of shuffling them.
    shared = Scratch(pages.sparkSession, "shared-payloads").land(
        pages.where(F.octet_length(payload) >= MIN_SHARED_BYTES).groupBy(F.sha1(payload).alias("digest")).agg(
            F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"), "digests")
    is_large = F.char_length(payload) >= LARGE_PAGE
    write_records(pages.where(~is_large), shared, folder, RECORDS_PER_FILE, "error")
    write_records(pages.where(is_large), shared, folder, LARGE_RECORDS_PER_FILE, "append")


def write_records(pages: DataFrame, shared: DataFrame, folder: str, records_per_file: int, mode: str) -> None:
    """Write the records of ``pages`` to ``folder``; ``shared`` names the page that stores a payload of several."""
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A").alias("url"),
        F.date_format(F.coalesce("captured_at", F.lit(0).cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        text_or_empty("html").alias("payload")).withColumn("digest", F.sha1("payload"))
    rows = rows.join(shared, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("page_id") != F.col("stored"), F.lit(False)))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("payload"))), F.lit(BREAK))
    block = F.concat(http, F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _lines(("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
               ("WARC-Record-ID", _record_id(F.col("page_id"))), ("WARC-Target-URI", F.col("url")),
               ("WARC-Date", F.col("date")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
               ("Content-Type", F.lit("application/http; msgtype=response"))),
        F.when(F.col("revisit"), _lines(("WARC-Refers-To", _record_id(F.col("stored"))),
                                        ("WARC-Profile", F.lit(IDENTICAL)))).otherwise(""),
        _lines(("Content-Length", F.octet_length("block"))), F.lit(BREAK))
    # The text writer puts the record end behind each row, so its files are plain WARC files.
    (rows.where("page_id IS NOT NULL").withColumn("block", block).select(F.concat(header, "block").alias("value"))
     .write.mode(mode).option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields (names in lower case) and block of each record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(RECORD_END.encode(), at)
        lines = content[at:end].decode("utf-8", "replace").split(BREAK)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
        start = end + len(RECORD_END)
        stop = start + int(fields["content-length"])
        yield at, fields, content[start:stop]
        at = stop + len(RECORD_END)


def capture_row(archive: str, offset: int, fields: dict[str, str], block: bytes) -> tuple:
    """Index row of a response or revisit record, whose digest is checked against a stored payload."""
    head, _, payload = block.partition(RECORD_END.encode())
    http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split(BREAK)[1:])}
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{archive}: the payload at byte {offset} does not match its digest")
    page = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    url = fields["warc-target-uri"]
    return (page("warc-record-id"), url, url_key(url), fields["warc-date"], fields["warc-type"], digest,
            int(http["content-length"]), page("warc-refers-to"), archive, offset)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One index row per record of the folder's archives; each archive's rows are a run sorted by key and time."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = sorted((capture_row(path, *record) for record in parse_records(content.as_py())), key=capture_order)
                if rows:
                    yield capture_batch(rows)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(index, CAPTURE)


def capture_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64() if column.endswith("long") else pa.string() for column in CAPTURE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], CAPTURE_COLUMNS)


def capture_order(row: tuple) -> tuple:
    return row[2], row[3], row[0]


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a new head replays one path."""

    def __init__(self, runs: list[Iterator[tuple]], order: Callable[[tuple], tuple]):
        self.runs, self.order = runs, order
        self.heads = [next(run, None) for run in runs]
        self.keys = [self.key_of(head) for head in self.heads]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self.replay(run)

    def key_of(self, head: tuple | None) -> tuple:
        return (head is None, () if head is None else self.order(head))  # a run that has ended loses every match

    def replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # while the tree is built, the first to come waits for its opponent
                self.losers[node] = winner
                return
            if self.keys[other] < self.keys[winner]:
                self.losers[node], winner = winner, other
            node //= 2
        self.winner = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self.keys[run] = self.key_of(self.heads[run])
            self.replay(run)


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in capture order, by merging the ascending runs that they consist of."""
    received = list(batches)
    if not received:
        return
    rows = pa.Table.from_batches(received)
    keys = list(zip(*(rows[column].to_pylist() for column in CAPTURE_ORDER)))
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    merged = iter(LoserTree([iter(range(*run)) for run in pairwise(cuts)], keys.__getitem__))
    while places := list(islice(merged, RECORDS_PER_FILE)):
        yield from rows.take(places).combine_chunks().to_batches()


def merge_captures(captures: DataFrame) -> DataFrame:
    """All runs of ``captures`` as one, ordered by URL key, time and page across its partitions.

    The sorted runs are landed as files and cut into ranges of the whole
    order, so even the history of one very frequent URL is spread over tasks.
    The slices of the runs arrive in a range as they were sorted; a loser
    tree merges them, and nothing sorts them again. The number of ranges
    grows with the index, so that a range always fits into a worker.
    Repeated captures all stay, in the order of their archives.
    """
    spark = captures.sparkSession
    runs = Scratch(spark, "captures").land(captures.select(*CAPTURE_COLUMNS), "runs")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), runs.count() // ROWS_PER_RANGE + 1)
    return runs.repartitionByRange(ranges, *CAPTURE_ORDER).mapInArrow(merge_runs, CAPTURE)
