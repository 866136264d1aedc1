"""DuckDB SQL equivalent of the matrix-vector product job."""

MATRIX_VECTOR_PRODUCT = """
WITH valid AS (SELECT * FROM matrix_elements WHERE isfinite(val) AND j IS NOT NULL),
cells AS (SELECT i, j, val FROM valid WHERE kind = 'matrix' AND i IS NOT NULL),
entries AS (SELECT j, val FROM valid WHERE kind = 'vector'),
indices AS (SELECT i FROM cells UNION SELECT j FROM cells UNION SELECT j FROM entries)
SELECT indices.i, coalesce(sum(cells.val * entries.val), 0) AS x
FROM indices LEFT JOIN cells USING (i) LEFT JOIN entries USING (j)
GROUP BY indices.i"""
