"""Reports over stored matrices (``matrix_cells`` and ``matrix_sizes``).

Operands are validated before use: repeated lines count once, and lines with NULL
values, indexes outside the shape or conflicting values are left out (and listed by
``matrix_cell_quarantine``). Each function takes a SparkSession and the folder holding
the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.operators import matrix as mx
from tickgrid.sources import matrix_files as mf
from tickgrid.session import table

OPERANDS = [("exposures", "A"), ("loadings", "B"), ("basis", "A"), ("mixer", "B")]
PRODUCTS = [("exposures", "loadings"), ("basis", "mixer")]


def _cells(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "matrix_cells"), table(spark, tables_dir, "matrix_sizes")


def operand(spark: SparkSession, tables_dir: str, matrix: str, tag: str) -> DataFrame:
    cells, sizes = _cells(spark, tables_dir)
    return mf.validated_cells(cells, sizes, matrix, tag)


def conforming_shapes(sizes: DataFrame, left: str, right: str) -> tuple[int, int, int]:
    """``(n, m, p)`` for ``left (n × m) · right (m × p)``; fails before any product otherwise."""
    n, m = mf.shape_of(sizes, left)
    m2, p = mf.shape_of(sizes, right)
    if m != m2:
        raise ValueError(f"{left} has {m} columns but {right} has {m2} rows")
    return n, m, p


def matrix_operand(spark: SparkSession, tables_dir: str, matrix: str = "exposures", tag: str = "A") -> DataFrame:
    """One stored matrix as validated, distinct coordinate cells; stored zeros kept."""
    return operand(spark, tables_dir, matrix, tag)


def nonzero_cells(spark: SparkSession, tables_dir: str, matrix: str = "loadings", tag: str = "B") -> DataFrame:
    """A validated operand without the cells exactly equal to zero."""
    return mx.drop_zeros(operand(spark, tables_dir, matrix, tag))


def matrix_cell_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct bad operand line with the first reason it fails."""
    cells, sizes = _cells(spark, tables_dir)
    return mf.cell_quarantine(cells, sizes, OPERANDS)


def matrix_product_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of each planned product and whether its operands conform."""
    sizes = table(spark, tables_dir, "matrix_sizes")
    plans = spark.createDataFrame(PRODUCTS, "left_matrix string, right_matrix string")
    left = sizes.select(F.col("matrix").alias("left_matrix"), F.col("rows"), F.col("cols").alias("inner_l"))
    right = sizes.select(F.col("matrix").alias("right_matrix"), F.col("rows").alias("inner_r"), F.col("cols"))
    j = plans.join(left, "left_matrix", "left").join(right, "right_matrix", "left")
    known = F.col("rows").isNotNull() & F.col("cols").isNotNull()
    return j.select(
        "left_matrix", "right_matrix",
        F.when(known, F.col("rows")).cast("long").alias("rows"),
        F.when(known, F.col("cols")).cast("long").alias("cols"),
        F.when(known, F.col("inner_l") == F.col("inner_r")).alias("conforms"),
    )


def sparse_matmul(spark: SparkSession, tables_dir: str, left: str = "exposures", right: str = "loadings",
                  salt: int = 8) -> DataFrame:
    """Sparse product of two validated operands, zero cells dropped; hot inner indexes are salted."""
    cells, sizes = _cells(spark, tables_dir)
    conforming_shapes(sizes, left, right)
    return mx.matmul(mf.validated_cells(cells, sizes, left, "A"), mf.validated_cells(cells, sizes, right, "B"),
                     salt=salt)


def similar_matrix_rows(spark: SparkSession, tables_dir: str, matrix: str = "exposures", top: int = 10) -> DataFrame:
    """The ten rows of a stored matrix that are most similar to each row, by cosine."""
    return mx.similar_rows(operand(spark, tables_dir, matrix, "A"), top)


def block_matmul(spark: SparkSession, tables_dir: str, left: str = "basis", right: str = "mixer",
                 groups: int = 7) -> DataFrame:
    """Tiled product of two validated operands over a ``groups × groups`` grid."""
    cells, sizes = _cells(spark, tables_dir)
    n, m, p = conforming_shapes(sizes, left, right)
    a = mf.validated_cells(cells, sizes, left, "A")
    b = mf.validated_cells(cells, sizes, right, "B")
    return mx.block_matmul(a, b, n, m, p, groups)


def _square(spark: SparkSession, tables_dir: str, matrix: str, tag: str) -> tuple[DataFrame, int]:
    cells, sizes = _cells(spark, tables_dir)
    n, m = mf.shape_of(sizes, matrix)
    if n != m:
        raise ValueError(f"{matrix} is {n} × {m}, not square")
    return mf.validated_cells(cells, sizes, matrix, tag), n


def mixer_power(spark: SparkSession, tables_dir: str, exponent: int = 6) -> DataFrame:
    """The mixer matrix to the sixth power by repeated sparse multiplication."""
    mat, _ = _square(spark, tables_dir, "mixer", "B")
    return mx.matrix_power(mat, exponent)


def power_iteration_vector(spark: SparkSession, tables_dir: str, steps: int = 50) -> DataFrame:
    """Fifty steps of normalised power iteration on the mixer matrix."""
    mat, n = _square(spark, tables_dir, "mixer", "B")
    return mx.power_iteration(mat, n, steps)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

def _operand_sql(matrix: str, tag: str) -> str:
    return f"""
SELECT i, j, min(value) AS value FROM (
  SELECT DISTINCT c.i, c.j, c.value FROM matrix_cells c JOIN matrix_sizes s USING (matrix)
  WHERE c.matrix = '{matrix}' AND c.tag = '{tag}' AND c.value IS NOT NULL
    AND c.i >= 0 AND c.i < s.rows AND c.j >= 0 AND c.j < s.cols)
GROUP BY i, j HAVING min(value) = max(value)"""


def _product_sql(a: str, b: str) -> str:
    return f"""
SELECT a.i, b.j, sum(a.value * b.value) AS value FROM ({a}) a JOIN ({b}) b ON a.j = b.i
GROUP BY a.i, b.j HAVING sum(a.value * b.value) <> 0"""


MATRIX_OPERAND_SQL = _operand_sql("exposures", "A")

NONZERO_CELLS_SQL = f"SELECT * FROM ({_operand_sql('loadings', 'B')}) WHERE value <> 0"

SPARSE_MATMUL_SQL = _product_sql(_operand_sql("exposures", "A"), _operand_sql("loadings", "B"))

BLOCK_MATMUL_SQL = _product_sql(_operand_sql("basis", "A"), _operand_sql("mixer", "B"))

SIMILAR_MATRIX_ROWS_SQL = f"""
WITH a AS ({_operand_sql("exposures", "A")}),
l AS (SELECT i, sqrt(sum(value * value)) AS length FROM a GROUP BY i HAVING sum(value * value) > 0),
c AS (SELECT x.i, y.i AS j, sum(x.value * y.value) / any_value(lx.length * ly.length) AS cosine
      FROM a x JOIN a y ON x.j = y.j AND x.i <> y.i JOIN l lx ON lx.i = x.i JOIN l ly ON ly.i = y.i GROUP BY x.i, y.i)
SELECT i, (row_number() OVER (PARTITION BY i ORDER BY round(cosine, 12) DESC, j))::INTEGER AS rank, j, cosine
FROM c WHERE cosine > 1e-12 QUALIFY rank <= 10"""

MATRIX_PRODUCT_SHAPE_SQL = """
SELECT p.l AS left_matrix, p.r AS right_matrix, a.rows, b.cols, a.cols = b.rows AS conforms
FROM (VALUES ('exposures', 'loadings'), ('basis', 'mixer')) p(l, r)
LEFT JOIN matrix_sizes a ON a.matrix = p.l LEFT JOIN matrix_sizes b ON b.matrix = p.r"""

MATRIX_CELL_QUARANTINE_SQL = """
WITH l AS (SELECT DISTINCT c.matrix, c.tag, c.i, c.j, c.value, s.rows, s.cols FROM matrix_cells c
           LEFT JOIN matrix_sizes s USING (matrix)
           WHERE (c.matrix, c.tag) IN (('exposures', 'A'), ('loadings', 'B'), ('basis', 'A'), ('mixer', 'B'))),
f AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                     WHEN NOT coalesce(i >= 0 AND i < rows AND j >= 0 AND j < cols, FALSE) THEN 'out_of_range'
                     WHEN min(value) OVER w <> max(value) OVER w THEN 'conflict' END AS reason
      FROM l WINDOW w AS (PARTITION BY matrix, i, j))
SELECT matrix, tag, i, j, value, reason FROM f WHERE reason IS NOT NULL"""

_MIXER = _operand_sql("mixer", "B")
_MIXER2 = _product_sql(_MIXER, _MIXER)
_MIXER4 = _product_sql(_MIXER2, _MIXER2)

MIXER_POWER_SQL = _product_sql(_MIXER4, _MIXER2)

MATRIX_TEXT_LINES_SQL = f"""
SELECT i, j, 'C' || chr(9) || i || chr(9) || j || chr(9) || printf('%.3f', value::DECIMAL(38, 9)) AS line
FROM ({SPARSE_MATMUL_SQL})"""
