"""Reports over raw trade file lines (``deal_files``): layouts, decoded trades and quarantine.

Each function takes a SparkSession and the folder holding the tables and returns a
DataFrame. The same operators read trade files from disk through
``tickgrid.sources.trade_files.read_trade_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickgrid.session import table
from tickgrid.sources import trade_files as tf


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "deal_files").select("file_path", "line_no", "line")


def decode_trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades read at the fixed default positions; lines that do not decode are dropped."""
    return tf.decode_fixed_positions(_lines(spark, tables_dir))


def file_header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the positions its header gives to the four used fields, and whether headers conflict."""
    return tf.header_layouts(_lines(spark, tables_dir))


def trade_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line that cannot become a trade, with the first reason it fails."""
    return tf.quarantine(tf.classify_lines(_lines(spark, tables_dir)))


def decoded_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of every good line under its file's header layout."""
    return tf.good_trades(tf.classify_lines(_lines(spark, tables_dir)))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_CLEAN = "regexp_replace(line, '\\r$', '')"


def _pos_sql(name: str, default: int) -> str:
    return (f"coalesce(list_max(list_filter(range(len(string_split(t, ','))), "
            f"lambda k: contains(string_split(t, ',')[k + 1], '{name}'))), {default})")


_MOMENT = """CASE WHEN regexp_full_match({m}, '[0-9]{{17}}') AND substr({m}, 13, 2) <= '59'
  THEN try_strptime(substr({m}, 1, 14), '%Y%m%d%H%M%S') + to_milliseconds(substr({m}, 15, 3)::INT) END"""
_ID = "CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') THEN try_cast(trim({v}) AS BIGINT) END"
_PRICE = ("CASE WHEN regexp_full_match(trim({v}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
          "AND isfinite(try_cast(trim({v}) AS DOUBLE)) THEN try_cast(trim({v}) AS DOUBLE) END")

FILE_HEADER_LAYOUTS_SQL = f"""
WITH h AS (SELECT file_path, line_no, {_pos_sql('SYMBOL', 0)} AS sp, {_pos_sql('MOMENT', 2)} AS mp,
                  {_pos_sql('ID_DEAL', 3)} AS ip, {_pos_sql('PRICE_DEAL', 4)} AS pp
           FROM (SELECT *, {_CLEAN} AS t FROM deal_files) WHERE t LIKE '#%'),
f AS (SELECT DISTINCT file_path FROM deal_files),
a AS (SELECT file_path, count(*) AS header_lines, arg_min((sp, mp, ip, pp), line_no) AS first,
             count(DISTINCT (sp, mp, ip, pp)) > 1 AS conflicting FROM h GROUP BY file_path)
SELECT f.file_path, coalesce(a.header_lines, 0)::BIGINT AS header_lines,
       coalesce(a.first[1], 0)::INTEGER AS symbol_pos, coalesce(a.first[2], 2)::INTEGER AS moment_pos,
       coalesce(a.first[3], 3)::INTEGER AS deal_id_pos, coalesce(a.first[4], 4)::INTEGER AS price_pos,
       coalesce(a.conflicting, FALSE) AS conflicting
FROM f LEFT JOIN a USING (file_path)"""

_FIELDS = "string_split({clean}, ',')".format(clean=_CLEAN)


def decoded_sql(positions: str, key: str = "file_path") -> str:
    return f"""
WITH lay AS ({positions}),
b AS (SELECT d.file_path, d.line_no, d.line, {_FIELDS} AS f, lay.* EXCLUDE ({key})
      FROM deal_files d JOIN lay USING ({key})
      WHERE NOT {_CLEAN} LIKE '#%' AND NOT regexp_full_match({_CLEAN}, ' *')),
v AS (SELECT *, f[symbol_pos + 1] AS sym, {_MOMENT.format(m='f[moment_pos + 1]')} AS ts,
             {_ID.format(v='f[deal_id_pos + 1]')} AS did, {_PRICE.format(v='f[price_pos + 1]')} AS px,
             greatest(symbol_pos, moment_pos, deal_id_pos, price_pos) >= len(f) AS missing FROM b)
SELECT *, CASE WHEN conflicting THEN 'conflicting_header' WHEN missing THEN 'missing_field'
               WHEN ts IS NULL THEN 'bad_moment' WHEN did IS NULL THEN 'bad_id'
               WHEN px IS NULL THEN 'bad_price' END AS reason FROM v"""


TRADE_LINE_QUARANTINE_SQL = f"""
SELECT file_path, line_no, reason, line FROM ({decoded_sql(FILE_HEADER_LAYOUTS_SQL)}) WHERE reason IS NOT NULL"""

DECODED_TRADES_SQL = f"""
SELECT file_path, line_no, sym AS symbol, ts, did AS deal_id, px AS price
FROM ({decoded_sql(FILE_HEADER_LAYOUTS_SQL)}) WHERE reason IS NULL"""

DECODE_TRADE_LINES_SQL = f"""
SELECT file_path, line_no, sym AS symbol, ts, did AS deal_id, px AS price FROM ({decoded_sql(
    "SELECT DISTINCT file_path, 0 AS symbol_pos, 2 AS moment_pos, 3 AS deal_id_pos, 4 AS price_pos, "
    "FALSE AS conflicting FROM deal_files")}) WHERE reason IS NULL"""
