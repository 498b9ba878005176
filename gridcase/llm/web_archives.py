"""WARC files of web pages, written and read back by Spark.

Writing: equal pages of some size are stored once; the others become revisit
records that name the stored one.

Reading: a file is cut wherever the first characters of a record stand, so also
inside pages that contain them. Each piece that starts like a record says by its
length where the next record must start. Following these offsets from the start
of a file, by pointer jumping, reaches the true records and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcase.session import new_job_dir, stored

MAGIC = "WARC/1."  # no part of it can start another one, so a search never misses an overlap
BREAK = "\r\n"
BLANK = BREAK * 2
SHARED_BYTES = 1000  # smaller pages are stored each time
LAST_RUN = (1 << 63) - 1  # the run that goes on to the end of its file


def archive_records(pages: DataFrame, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with what their records say.

    Adds ``payload`` (the html, empty for null), ``payload_bytes``,
    ``payload_digest`` (SHA-1, hex), ``record_type`` and ``refers_to``. Of equal
    payloads of at least ``shared_bytes`` bytes the one with the largest
    ``page_id`` is a ``response`` and the others are a ``revisit`` of it; all
    others are responses. Rows that repeat that id are responses too, and so are
    pages without an id.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha1(payload.cast("binary")).alias("payload_digest"))
    # Only digests that occur again are looked up. Spark knows the size of the
    # stored table: it sends a small one to all tasks and splits hot keys otherwise.
    again = stored(rows.filter(F.col("payload_bytes") >= shared_bytes).groupBy("payload_digest")
                   .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    found = rows.join(again, "payload_digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("refers_to"), F.lit(False))
    return (found.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("refers_to"))))


def write_archives(records: DataFrame, path: str, compression: str = "none") -> None:
    """Writes one WARC file per partition of ``records`` to the new folder ``path``.

    A record's block is the page's HTTP response; a revisit has its header alone.
    ``compression="gzip"`` packs each file as a whole and not record by record.
    White space and control characters in a URL are escaped.
    """
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    url = F.col("url")
    for character in "\0\t\n\v\f\r \x7f":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit(BREAK))
    profile = line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    header = F.concat(
        F.lit(f"{MAGIC}1{BREAK}"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", record_id("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        F.when(revisit, F.concat(profile, line("WARC-Refers-To", record_id("refers_to")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")),
        F.lit(BREAK))
    block = F.concat(header, http, F.when(revisit, "").otherwise(F.col("payload")))
    records.select(block.alias("value")).write.option("lineSep", BLANK).option("compression", compression).text(path)


def _field(head: F.Column, name: str) -> F.Column:
    """The value of a header line; null if there is none."""
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at each ``MAGIC``, as a stored table.

    ``size`` is a piece's length in bytes, and ``record_bytes`` the length of the
    record that it starts: null if it doesn't look like a record's start.
    """
    cut = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", BLANK, 1)
    is_head = F.col("value").rlike(r"^\d\r\n") & F.contains("value", F.lit(BLANK))
    record_bytes = F.octet_length(head) + len(BLANK) + _field(head, "Content-Length").try_cast("long")
    return stored(cut.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"), F.octet_length("value").cast("long").alias("size"),
        F.when(is_head, record_bytes).alias("record_bytes"), "value"))


def true_records(pieces: DataFrame) -> DataFrame:
    """The record that each piece belongs to, found from each file's start.

    Returns ``file``, ``piece``, ``start`` (where the piece starts in its unpacked
    file), ``owner`` (the ``start`` of its record) and ``alone`` (the piece is its
    whole record). ``owner`` is null before the first record and from a broken one on.

    Pieces whose successor is the next piece form runs. Only a run's last piece
    needs a pointer: to the run that holds its successor. Doubling the pointers
    reaches all runs of the chain in a number of steps that grows with the
    logarithm of their number. A file's pieces are put in order in one task, as
    a row of numbers each.
    """
    order = Window.partitionBy("file").orderBy("split", "piece")
    after = F.sum(F.col("size") + len(MAGIC)).over(order)
    start = F.col("after") - F.col("size") - len(MAGIC)
    successor = start + F.col("record_bytes") + len(BLANK + MAGIC)
    placed = pieces.select("file", "split", "piece", "size", "record_bytes", after.alias("after")).select(
        "file", "split", "piece", start.alias("start"), successor.alias("successor"),
        F.coalesce(successor == F.col("after"), F.lit(False)).alias("alone"))
    run = F.min(F.when(~F.col("alone"), F.col("start"))).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    placed = stored(placed.withColumn("run", F.coalesce(run, F.lit(LAST_RUN))))

    entries = placed.select("file", F.col("start").alias("entry"), F.col("run").alias("to"))
    pointers = stored(placed.filter("start = run and successor is not null")
                      .select("file", F.col("run").alias("from"), F.col("successor").alias("entry")).join(entries, ["file", "entry"]))
    # Nothing stands before the first MAGIC, so the first record follows right behind it.
    first = entries.filter(F.col("entry") == len(MAGIC))
    reached, jumps = first.select("file", F.col("to").alias("from")), pointers.select("file", "from", "to")
    while not jumps.isEmpty():
        reached = stored(reached.union(reached.join(jumps, ["file", "from"]).select("file", "to")).distinct())
        further = jumps.select("file", F.col("from").alias("to"), F.col("to").alias("beyond"))
        jumps = stored(jumps.join(further, ["file", "to"]).select("file", "from", F.col("beyond").alias("to")))

    entered = first.unionByName(pointers.join(reached, ["file", "from"], "left_semi").drop("from")).withColumnRenamed("to", "run")
    followed = placed.join(entered, ["file", "run"], "left")
    record = F.last(F.when(F.col("start") >= F.col("entry"), F.struct("start", "successor")), ignorenulls=True).over(order)
    return followed.withColumn("record", record).select(
        "file", "piece", "start", F.when(F.col("start") < F.col("record.successor"), F.col("record.start")).alias("owner"), "alone")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in ``path``.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload``,
    ``payload_bytes``, ``payload_digest`` and ``intact``. Size and digest are those of the
    payload that was read, or for a revisit those that its header gives for the
    shared one. The payload of an HTTP response leaves out the HTTP header; that of
    another record is its block. ``intact`` is false if the record is cut short or
    has another payload than its (hexadecimal) digest says. Records behind a
    wrong length are left out, as nothing tells where they start. Files without a
    record give no rows.
    """
    pieces = _pieces(spark, path)
    places = true_records(pieces)
    # Nearly all pieces are whole records and stay where they are; only the others move.
    others = stored(places.filter(~(F.col("alone") & F.coalesce(F.col("owner") == F.col("start"), F.lit(False)))))
    whole = pieces.join(others.select("piece"), "piece", "left_anti").select("record_bytes", "value")
    parts = pieces.select("piece", "record_bytes", "value").join(others.filter("owner is not null"), "piece")
    texts = F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))), lambda p: p["value"])
    joined = parts.groupBy("file", "owner").agg(
        F.max(F.when(F.col("start") == F.col("owner"), F.col("record_bytes"))).alias("record_bytes"),
        F.array_join(texts, MAGIC).alias("value")).select("record_bytes", "value")

    text = F.substring(F.col("value").cast("binary"), F.lit(1), F.col("record_bytes").cast("int")).cast("string")
    records = whole.unionByName(joined).select(
        (F.octet_length("value") >= F.col("record_bytes")).alias("complete"), F.split(text, BLANK, 2).alias("parts")).select(
        "complete", F.col("parts")[0].alias("head"), F.col("parts")[1].alias("block"))
    http = F.coalesce(_field(F.col("head"), "Content-Type").startswith("application/http"), F.lit(False))
    records = records.withColumn("parts", F.when(http, F.split("block", BLANK, 2)).otherwise(F.array(F.lit(""), "block"))).drop("block")
    head, revisit = F.col("head"), F.col("record_type") == "revisit"
    digest = F.substring_index(_field(head, "WARC-Payload-Digest"), ":", -1)
    return records.select(
        _field(head, "WARC-Record-ID").alias("record_id"), _field(head, "WARC-Type").alias("record_type"),
        _field(head, "WARC-Target-URI").alias("target_uri"), _field(head, "WARC-Refers-To").alias("refers_to"),
        F.coalesce(F.get("parts", F.lit(1)), F.lit("")).alias("payload"), digest.alias("given"), "complete",
        _field(F.concat(F.lit(BREAK), F.col("parts")[0]), "Content-Length").try_cast("long").alias("given_bytes"),
    ).select(
        "record_id", "record_type", "target_uri", "refers_to", "payload",
        F.when(revisit, F.col("given_bytes")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("given")).otherwise(F.sha1(F.col("payload").cast("binary"))).alias("payload_digest"),
        "complete", "given",
    ).select("record_id", "record_type", "target_uri", "refers_to", "payload", "payload_bytes", "payload_digest",
             (F.col("complete") & ~F.coalesce(F.col("given").rlike("^[0-9a-f]{40}$") & (F.col("given") != F.col("payload_digest")),
                                              F.lit(False))).alias("intact"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to packed WARC files and lists the records that are read back."""
    path = new_job_dir(spark, "archives")
    write_archives(archive_records(spark.read.parquet(f"{root}/pages.parquet")), path, compression="gzip")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")
