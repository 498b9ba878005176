"""Zones, lines and interfaces of each case's transmission network.

The network file is ragged: its zone part and line part are padded to the
same length, so blank rows follow the real ones. Zone and line ids are row
positions. The network parts have one row per zone or line, so per-case
windows over them are bounded by the network's size, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcase.functions.columns import direction_sign
from gridcase.operators.components import connected_components
from gridcase.session import stored

# Base power of the per-unit system, in MW.
BASE_POWER_MW = 100.0


def zone_table(grid_zones: DataFrame) -> DataFrame:
    """Zones of each case: the first n rows, n = count of filled network zones."""
    counts = (grid_zones.groupBy("case_id")
              .agg(F.count("network_zone").alias("n_zones")))
    return (grid_zones.join(counts, "case_id")
            .filter((F.col("zone_no") >= 1) & (F.col("zone_no") <= F.col("n_zones")))
            .select("case_id", "zone_no", "zone_name",
                    F.when(F.col("zone_no") == 1, F.lit("REF")).otherwise(F.lit("PQ"))
                    .alias("bus_type")))


def non_missing_rows(grid_zones: DataFrame, grid_lines: DataFrame) -> DataFrame:
    """Filled and blank rows of the two parts of each case's network file."""

    def part(df, name, key, value):
        filled = F.col(value).isNotNull()
        return (df.groupBy("case_id")
                .agg(F.count("*").alias("n_rows"),
                     F.count(value).alias("n_filled"),
                     F.max(F.when(filled, F.col(key))).alias("last_filled"),
                     F.min(F.when(~filled, F.col(key))).alias("first_blank"))
                .select("case_id", F.lit(name).alias("part"), "n_rows", "n_filled",
                        (F.col("last_filled").isNull() | F.col("first_blank").isNull()
                         | (F.col("last_filled") < F.col("first_blank"))).alias("trailing_only")))

    return (part(grid_zones, "zones", "zone_key", "network_zone")
            .unionByName(part(grid_lines, "lines", "line_key", "line_no")))


def line_limits(grid_lines: DataFrame, line_expansion: DataFrame) -> DataFrame:
    """Each line's rating with built expansion, per-unit rating and limits.

    Lines are the first n rows of the line part in ``line_key`` order, n the
    count of filled line numbers. Expansion takes the lowest ``row_no`` per line;
    a case without expansion rows adds 0, a line missing from a case's
    expansion rows gets null.
    """
    # Row position and filled count by a window over one case's line part; a
    # network file has one row per line, so the window is bounded by the
    # network's size, not by the data volume.
    w = Window.partitionBy("case_id")
    lines = (grid_lines
             .withColumn("pos", F.row_number().over(w.orderBy("line_key")))
             .withColumn("n_lines", F.count("line_no").over(w))
             .filter(F.col("pos") <= F.col("n_lines")))
    first_expansion = (line_expansion.groupBy("case_id", "line_no")
                       .agg(F.min_by("new_trans_capacity_mw", "row_no").alias("exp_mw")))
    expanded_cases = (line_expansion.select("case_id").distinct()
                      .withColumn("has_expansion", F.lit(True)))
    out = (lines.join(first_expansion, ["case_id", "line_no"], "left")
           .join(expanded_cases, "case_id", "left")
           .withColumn("new_mw", F.when(F.col("has_expansion"), F.col("exp_mw"))
                       .otherwise(F.lit(0.0)))
           .withColumn("rating_mw", F.col("line_max_flow_mw") + F.col("new_mw")))
    return out.select(
        "case_id", "line_no", "start_zone", "end_zone", "new_mw", "rating_mw",
        (F.col("rating_mw") / BASE_POWER_MW).alias("rating_pu"),
        (F.col("rating_mw") * F.col("profile_forward")).alias("fwd_limit_mw"),
        (F.col("rating_mw") * F.col("profile_reverse")).alias("rev_limit_mw"))


def interface_limits(flow_groups: DataFrame) -> DataFrame:
    """Each interface's limits: 0 and the limit of its first row."""
    return (flow_groups.groupBy("case_id", "group_name")
            .agg(F.min_by("limit_mw", "row_no").alias("max_mw"))
            .select("case_id", "group_name", F.lit(0.0).alias("min_mw"), "max_mw"))


def interface_members(flow_groups: DataFrame, lines: DataFrame) -> DataFrame:
    """Member lines of each interface with the sign of the last member row."""
    known = lines.select("case_id", F.col("line_no").alias("line_number"))
    return (flow_groups.join(known, ["case_id", "line_number"], "left_semi")
            .groupBy("case_id", "group_name", "line_number")
            .agg(F.max_by("direction", "row_no").alias("direction"))
            .select("case_id", "group_name", F.col("line_number").alias("line_no"),
                    direction_sign("direction").alias("sign")))


def zone_islands(zones: DataFrame, lines: DataFrame) -> DataFrame:
    """Connected groups of zones joined by lines with a positive rating.

    An island is named by its smallest zone number. Lines that end in a zone
    the case lacks join nothing.
    """
    vertices = stored(zones.select("case_id", "zone_no").distinct())
    zone = lambda number: F.struct("case_id", F.col(number).cast("int").alias("zone_no"))
    live = (lines.filter(F.col("rating_mw") > 0)
            .join(vertices.withColumnRenamed("zone_no", "start_zone"), ["case_id", "start_zone"], "left_semi")
            .join(vertices.withColumnRenamed("zone_no", "end_zone"), ["case_id", "end_zone"], "left_semi")
            .select(zone("start_zone").alias("a"), zone("end_zone").alias("b")))
    joined = connected_components(live).select("node.case_id", "node.zone_no", F.col("component.zone_no").alias("island"))
    labels = (vertices.join(joined, ["case_id", "zone_no"], "left")
              .select("case_id", "zone_no", F.coalesce("island", "zone_no").alias("island")))
    sizes = labels.groupBy("case_id", "island").agg(F.count("*").cast("int").alias("island_size"))
    return (labels.join(sizes, ["case_id", "island"])
            .select("case_id", F.col("zone_no").cast("int"), F.col("island").cast("int"),
                    "island_size"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ZONE_TABLE_SQL = """
SELECT z.case_id, z.zone_no, z.zone_name, CASE WHEN z.zone_no = 1 THEN 'REF' ELSE 'PQ' END AS bus_type
FROM grid_zones z
JOIN (SELECT case_id, count(network_zone) AS n FROM grid_zones GROUP BY case_id) c USING (case_id)
WHERE z.zone_no BETWEEN 1 AND c.n
"""

NON_MISSING_ROWS_SQL = """
SELECT case_id, 'zones' AS part, count(*) AS n_rows, count(network_zone) AS n_filled,
       coalesce(max(zone_key) FILTER (WHERE network_zone IS NOT NULL)
                < min(zone_key) FILTER (WHERE network_zone IS NULL), true) AS trailing_only
FROM grid_zones GROUP BY case_id
UNION ALL
SELECT case_id, 'lines', count(*), count(line_no),
       coalesce(max(line_key) FILTER (WHERE line_no IS NOT NULL)
                < min(line_key) FILTER (WHERE line_no IS NULL), true)
FROM grid_lines GROUP BY case_id
"""

LINE_LIMITS_SQL = """
WITH pos AS (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY line_key) AS pos,
         count(line_no) OVER (PARTITION BY case_id) AS n
  FROM grid_lines),
exp AS (SELECT case_id, line_no, arg_min(new_trans_capacity_mw, row_no) AS exp_mw
        FROM line_expansion GROUP BY ALL),
l AS (
  SELECT p.case_id, p.line_no, p.start_zone, p.end_zone,
         CASE WHEN p.case_id IN (SELECT case_id FROM line_expansion) THEN e.exp_mw ELSE 0.0 END
           AS new_mw,
         p.line_max_flow_mw, p.profile_forward, p.profile_reverse
  FROM pos p LEFT JOIN exp e ON e.case_id = p.case_id AND e.line_no = p.line_no
  WHERE p.pos <= p.n)
SELECT case_id, line_no, start_zone, end_zone, new_mw,
       line_max_flow_mw + new_mw AS rating_mw, (line_max_flow_mw + new_mw) / 100 AS rating_pu,
       (line_max_flow_mw + new_mw) * profile_forward AS fwd_limit_mw,
       (line_max_flow_mw + new_mw) * profile_reverse AS rev_limit_mw
FROM l
"""

INTERFACE_LIMITS_SQL = """
SELECT case_id, group_name, 0.0 AS min_mw, arg_min(limit_mw, row_no) AS max_mw
FROM flow_groups GROUP BY case_id, group_name
"""

INTERFACE_MEMBERS_SQL = f"""
WITH lines AS ({LINE_LIMITS_SQL})
SELECT case_id, group_name, line_number AS line_no,
       CAST(CASE arg_max(direction, row_no) WHEN 'forward' THEN 1 WHEN 'reverse' THEN -1 END
            AS INTEGER) AS sign
FROM flow_groups
WHERE (case_id, line_number) IN (SELECT (case_id, line_no) FROM lines)
GROUP BY case_id, group_name, line_number
"""

ZONE_ISLANDS_SQL = f"""
WITH RECURSIVE zones AS ({ZONE_TABLE_SQL}),
lines AS ({LINE_LIMITS_SQL}),
edges AS (
  SELECT case_id, start_zone AS a, end_zone AS b FROM lines WHERE rating_mw > 0
  UNION SELECT case_id, end_zone, start_zone FROM lines WHERE rating_mw > 0),
live AS (
  SELECT e.* FROM edges e
  JOIN zones za ON za.case_id = e.case_id AND za.zone_no = e.a
  JOIN zones zb ON zb.case_id = e.case_id AND zb.zone_no = e.b),
reach(case_id, zone_no, other) AS (
  SELECT case_id, zone_no, zone_no FROM zones
  UNION
  SELECT r.case_id, r.zone_no, l.b FROM reach r JOIN live l ON l.case_id = r.case_id AND l.a = r.other),
isl AS (SELECT case_id, zone_no, min(other) AS island FROM reach GROUP BY ALL)
SELECT case_id, CAST(zone_no AS INTEGER) AS zone_no, CAST(island AS INTEGER) AS island,
       CAST(count(*) OVER (PARTITION BY case_id, island) AS INTEGER) AS island_size
FROM isl
"""
