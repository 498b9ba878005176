"""Secret scanning with corpus-wide ownership of each candidate.

Patterns find candidate credentials in whole texts. How a candidate spreads
over the corpus then separates two kinds that look alike: a key that is widely
copied, over many owners or many repositories, is an example, while one that
few have, and that looks random, is probably live, also if it leaked twice. Candidates are compared by hash, so the
aggregation never moves the secrets themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b, sha256
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.session import stored
from gridcase.llm.textbatch import add_columns, unused_name

# Kinds whose matches always count. Letters match ASCII letters only.
ASSIGNMENT = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                        re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Kinds that count unless the corpus says that the value is widely copied.
OWNED = {
    "github": re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{36,}"),
    "slack": re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    "google": re.compile(r"AIza[A-Za-z0-9_-]{35}"),
    "stripe": re.compile(r"[sr]k_live_[A-Za-z0-9]{16,}"),
    # Only at a token's start: a search from every place inside a long one takes quadratic time.
    "jwt": re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    # Line breaks may be escaped, as in JSON.
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++|\\++[nr])++"
                              r"-----END [A-Z ]*PRIVATE KEY-----"),
    "url_login": re.compile(r"(?<=://)[^\s/:@]++:[^\s/:@]{6,}+(?=@)"),
}
# A value is widely copied if it has more than this share of all owners, or of the
# repositories of its owners, so that a growing corpus alone changes no verdict.
OWNER_SHARE, REPOSITORY_SHARE = 0.01, 0.1
# Up to these numbers, no share counts as wide.
FEW_OWNERS, FEW_REPOSITORIES = 9, 99
KINDS = ["assign", "access", "hex", *OWNED]
# Values that documentation uses in place of a secret.
PLACEHOLDER = re.compile(r"example|sample|changeme|placeholder|dummy|your|xxxx|1234567|abcdef0", re.IGNORECASE)


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, number of the kind, end and secret value of each match, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    for kind, pattern in enumerate(OWNED.values(), 3):
        found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text)]
    return sorted(found)


def looks_live(value: str) -> bool:
    """Whether a value is random enough for a generated secret, and no placeholder."""
    counts = Counter(value).values()
    bits = -sum(n * log2(n / len(value)) for n in counts) / len(value)
    return bits >= 2.5 and not PLACEHOLDER.search(value)


def _joined(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


CANDIDATE = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                       ("value", pa.binary()), ("random", pa.bool_())])


def _candidate_columns(column: pa.Array) -> list:
    rows = []
    for text in column.to_pylist():
        found = candidates(text) if text else []
        base = [c for c in found if c[1] < 3]
        counts = Counter(c[1] for c in base)
        rows.append((counts[0], counts[1], counts[2], sha256(_joined(base).encode()).hexdigest(), [
            dict(start=start, kind=kind, end=end, random=looks_live(value),
                 value=blake2b(value.encode("utf-8", "replace"), digest_size=16).digest())
            for start, kind, end, value in found]))
    types = [pa.int64()] * 3 + [pa.string(), pa.list_(CANDIDATE)]
    return [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]


def ownership(found: DataFrame, sizes: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each value: ``value``, ``owners``, ``repositories``,
    and ``among``, all repositories of those owners, from ``sizes`` (``holder``, ``size``)."""
    pairs = found.groupBy("value", "owner", "repository").count()
    per_owner = pairs.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return (per_owner.join(sizes, F.col("owner").eqNullSafe(F.col("holder"))).groupBy("value")
            .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("size").alias("among")))


def scan(docs: DataFrame, owner: F.Column, repository: F.Column, owner_share: float = OWNER_SHARE,
         repository_share: float = REPOSITORY_SHARE) -> DataFrame:
    """Secrets in ``docs`` (columns ``doc_id`` and ``text``), one row per row.

    Returns ``doc_id``, ``text_key`` (a hash of the text), the number and digest
    of the always-counted kinds, ``secrets`` (start, kind, end, and ``live``:
    random-looking, and held by few owners and repositories or by at most
    ``owner_share`` of all owners and ``repository_share`` of the repositories of
    its owners) and ``n_examples`` (candidates that are copied
    more widely, or placeholders). The
    always-counted kinds are in ``secrets`` whatever the corpus says, others
    only if live. Null and empty texts have none; a null owner or repository
    counts as one of its own. Other columns of ``docs`` are not used.
    """
    read = docs.select("doc_id", F.col("text").alias("text"), F.xxhash64("text").alias("text_key"),
                       owner.cast("string").alias("owner"), repository.cast("string").alias("repository"))
    schema = ("n_assign long, n_access long, n_hex long, base_sha256 string, found "
              "array<struct<start:long,kind:int,end:long,value:binary,random:boolean>>")
    rows = stored(add_columns(read, "text", schema, _candidate_columns, drop=("text",)))
    found = rows.select("doc_id", "text_key", "owner", "repository", F.inline("found"))
    sizes = stored(rows.groupBy("owner", "repository").count()
                   .groupBy(F.col("owner").alias("holder")).agg(F.count("*").alias("size")))
    spread = stored(ownership(found, sizes))
    few_owners = F.col("owners") <= max(FEW_OWNERS, owner_share * sizes.count())
    few_repositories = F.col("repositories") <= F.greatest(F.lit(FEW_REPOSITORIES), repository_share * F.col("among"))
    # A hot value has many rows on one side only, which adaptive execution splits.
    judged = found.join(spread, "value").select(
        "doc_id", "text_key", "start", "kind", "end",
        (F.col("random") & few_owners & few_repositories).alias("live"))
    by_text = judged.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.array_sort(F.collect_set(F.struct("start", "kind", "end", "live"))).alias("all"))
    none = F.array().cast("array<struct<start:long,kind:int,end:long,live:boolean>>")
    joined = rows.drop("found", "owner", "repository").join(
        by_text, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    counted = F.filter("all", lambda s: (s["kind"] < 3) | s["live"])
    return joined.select(
        "doc_id", "text_key", "n_assign", "n_access", "n_hex", "base_sha256",
        F.coalesce(counted, none).alias("secrets"),
        F.coalesce(F.size(F.filter("all", lambda s: ~s["live"])), F.lit(0)).cast("long").alias("n_examples"))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping ones join."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, owner: F.Column, repository: F.Column) -> DataFrame:
    """``docs`` with each secret that ``scan`` lists replaced in the text.

    Texts without secrets stay as they are, nulls included; other columns pass
    through unchanged.
    """
    found_id, found_key, spans_in, both = (unused_name(docs, n) for n in ("found_id", "found_key", "spans_in", "both"))
    found = scan(docs, owner, repository).filter(F.size("secrets") > 0).select(
        F.col("doc_id").alias(found_id), F.col("text_key").alias(found_key), F.col("secrets").alias(spans_in))
    same = F.col("doc_id").eqNullSafe(F.col(found_id)) & (F.xxhash64("text") == F.col(found_key))
    joined = docs.join(found.dropDuplicates([found_id, found_key]), same, "left").withColumn(
        both, F.struct(F.col("text").alias("text"), F.col(spans_in).alias("secrets")))

    def compute(column: pa.Array) -> list:
        rows = zip(column.field("text").to_pylist(), column.field("secrets").to_pylist())
        return [pa.array([redact(t, [(s["start"], s["kind"], s["end"]) for s in spans]) if spans else t
                          for t, spans in rows], pa.string())]

    changed = add_columns(joined.drop("text", found_id, found_key, spans_in), both, "text string", compute, drop=(both,))
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document; a source is an owner, and each distinct text in it a repository."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.transform("secrets", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    found = scan(docs, F.col("source"), F.xxhash64("text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
                        F.array_join(spans, ",").alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"), "n_examples")
