"""Write web pages to WARC files, read them back, and index the captures in global order.

The files are plain WARC 1.1 that Spark writes and reads itself, so they can live in any store Spark knows.
Every record starts with a field naming the run, and readers split the files at that line: a payload cannot
hold it, and no task needs a whole file in memory.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
INDEX_SCHEMA = ("url_key string, captured string, record_id string, record_type string, payload_digest string, "
                "payload_bytes long, refers_to string, url string, run string")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC digests are written."""
    # Ten hex digits are eight base-32 digits; those are then renamed to the letters in use.
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top domain down, then path and query, in lower case."""
    address = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(www\.)?", ""))
    host = F.regexp_extract(address, r"^[^/?#:]*", 0)
    rest = F.regexp_replace(address, r"^[^/?#:]*|#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _field(name: str, value: Column) -> Column:
    """A header line, left out when the value is null."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(CRLF)), F.lit(""))


def write_archive(pages: DataFrame, path: str, captured: str | None = None, min_revisit_bytes: int = 0,
                  records_per_file: int = 20_000) -> str:
    """Write one WARC record per page below ``path`` (a new folder) and return the run's record separator.

    Needs ``page_id``, ``url`` and ``html``; a null html is an empty payload and a null url is left out.  Of
    pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest ``page_id``
    is a response; the others are revisits that refer to it and do not repeat the payload.  Smaller payloads
    are always responses, and so are repeated rows of the smallest ``page_id``.  ``captured`` (ISO time)
    defaults to now.

    Digests are grouped without the pages, and copies meet in a join that adaptive execution can split.
    """
    run = uuid.uuid4()
    captured = captured or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", body.alias("body"), payload_digest(body.cast("binary")).alias("digest"),
                         F.octet_length(body).alias("n"))
    firsts = (pages.filter(F.col("n") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
              .filter("copies > 1").select("digest", "first_id"))
    revisit = F.col("page_id") != F.col("first_id")
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("n"), F.lit(CRLF + CRLF))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body")))
    record = F.concat(
        _field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">")))),
        _field("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}"),
        _field("Content-Length", F.octet_length(block)), F.lit(CRLF), block, F.lit(CRLF + CRLF))
    # The separator opens every record: version line and the id of the run's description.
    opening = f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{run}>{CRLF}"
    # Spark's writer ends each row with its line separator, so a row carries the opening first and the
    # record's last line break is the separator.
    (pages.filter("digest is not null").join(firsts, "digest", "left")
     .select(F.concat(F.lit(opening), F.substring(record, F.lit(1), F.length(record) - 2)).alias("value"))
     .write.option("lineSep", CRLF).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))
    return opening


def read_archive(spark: SparkSession, path: str, opening: str) -> DataFrame:
    """Records of an archive: header fields, and size and digest of each response's payload as read.

    Columns: ``record_id``, ``record_type``, ``captured``, ``url``, ``refers_to``, ``payload_bytes``,
    ``payload_digest``, ``payload`` (binary, null for revisits), ``run`` (the file).  Sizes and digests of
    responses are computed from the bytes read; those of revisits are the ones their headers state.
    """
    raw = (spark.read.option("lineSep", opening).text(path)
           .select("value", F.col("_metadata.file_path").alias("run")).filter("value != ''"))
    end = F.instr("value", CRLF + CRLF)
    raw = raw.select("run", F.substring("value", F.lit(1), end + 1).alias("head"),
                     F.substring("value", end + 4, F.length("value")).alias("block"))

    def field(source: str, name: str) -> Column:
        found = F.regexp_extract(source, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)
        return F.when(found != "", found)

    start = F.instr("block", CRLF + CRLF)
    parsed = raw.select(
        "run", field("head", "WARC-Type").alias("record_type"), field("head", "WARC-Record-ID").alias("record_id"),
        field("head", "WARC-Date").alias("captured"), field("head", "WARC-Target-URI").alias("url"),
        field("head", "WARC-Refers-To").alias("refers_to"),
        F.substring_index(field("head", "WARC-Payload-Digest"), ":", -1).alias("stated_digest"),
        F.regexp_extract(F.substring("block", F.lit(1), start), r"\r\nContent-Length: (\d+)", 1).cast("long")
        .alias("stated_bytes"),
        # Two line breaks end the record.
        F.substring("block", start + 4, F.length("block") - start - 7).cast("binary").alias("payload"))
    response = F.col("record_type") == "response"
    return parsed.select(
        "record_id", "record_type", "captured", "url", "refers_to",
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("stated_bytes"))
        .alias("payload_bytes"),
        F.when(response, payload_digest(F.col("payload"))).otherwise(F.col("stated_digest")).alias("payload_digest"),
        F.when(response, F.col("payload")).alias("payload"), "run")


def merge_runs(runs: list[list], key=None) -> Iterator:
    """Merge sorted lists with a loser tree: each output costs one comparison per tree level.

    ``runs`` are sorted by ``key``; equal keys come in run order.
    """
    key = key or (lambda row: row)
    k = len(runs)
    if k == 0:
        return
    done = (1,)
    at = [0] * k

    def head(run: int) -> tuple:
        return (0, key(runs[run][at[run]]), run) if at[run] < len(runs[run]) else (*done, None, run)

    def less(a: tuple, b: tuple) -> bool:
        return a[0] < b[0] or a[0] == b[0] and (a[0] == 1 or a[1:] < b[1:])

    # Leaves k..2k-1 are the runs, inner nodes 1..k-1 keep the loser of their match.
    heads = [head(run) for run in range(k)]
    winner = [0] * k + list(range(k))
    loser = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if less(heads[a], heads[b]) else (b, a)
    best = winner[1] if k > 1 else 0
    while heads[best][0] == 0:
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = head(best)
        node = (best + k) // 2
        while node:
            if less(heads[loser[node]], heads[best]):
                best, loser[node] = loser[node], best
            node //= 2


def merge_index(records: DataFrame) -> DataFrame:
    """Capture histories: index entries of all files in global order of URL key, time and record id.

    Takes rows of ``read_archive`` (payloads are not carried along).  Each archive file is a capture run.  Runs
    are cut at common key ranges, sorted locally, and merged range by range with a loser tree, so partition
    order times row order is the global order.  A URL with very many captures spreads over several ranges,
    because time and record id are part of the range key.  Entries without a URL sort first.
    """
    entries = records.select(
        url_key(F.col("url")).alias("url_key"), F.coalesce("captured", F.lit("")).alias("captured"),
        F.coalesce("record_id", F.lit("")).alias("record_id"), "record_type", "payload_digest", "payload_bytes",
        "refers_to", "url", "run").checkpoint()  # cutting ranges reads the entries twice
    order = ["url_key", "captured", "record_id"]
    ranges = entries.repartitionByRange(*order).sortWithinPartitions("run", *order)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list] = {}
        names = None
        for batch in batches:
            names = batch.schema.names
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(row[-1], []).append(row)
        rows = []
        for row in merge_runs(list(runs.values()), key=lambda r: r[:3]):
            rows.append(row)
            if len(rows) == 10_000:
                yield _entries(names, rows)
                rows = []
        if rows:
            yield _entries(names, rows)

    return ranges.mapInArrow(merge, INDEX_SCHEMA)


def _entries(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)
