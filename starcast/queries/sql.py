"""DuckDB SQL fragments shared by the ``*_SQL`` constants. They favour clarity over performance."""

from __future__ import annotations

IS_USABLE = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND coalesce(isfinite(rating), false)"
)
FINITE_RATING = "CASE WHEN isfinite(rating) THEN rating END"
IS_ON_SCALE = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
EXPLODED_GENRE = "unnest(coalesce(string_split(genres, '|'), [NULL]))"
YEAR_RELEASED = """CASE WHEN regexp_full_match(left(right(title, 5), -1), ' *[0-9]+ *')
    THEN CAST(left(right(title, 5), -1) AS INTEGER) END"""
PENALTY_GRID = "(SELECT CAST(range AS DOUBLE) / 4 AS lam FROM range(41))"


def utc_date(epoch_seconds: str) -> str:
    """Build an expression that converts epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    return f"""CASE WHEN {epoch_seconds} BETWEEN -62135596800 AND 253402300799
    THEN DATE '1970-01-01' + CAST(floor({epoch_seconds} / 86400) AS INTEGER) END"""


YEAR_RATED = f"CAST(year({utc_date('rated_at')}) AS INTEGER)"


def usable(table: str) -> str:
    """Build a subquery that filters a rating table to rows with non-null ids and a finite rating."""
    return f"(SELECT * FROM {table} WHERE {IS_USABLE})"


def enriched(table: str = "ratings") -> str:
    """Build a subquery that left-joins title and genres onto a rating table."""
    return (
        f"(SELECT r.*, title, genres FROM {table} r LEFT JOIN movies USING (movie_id))"
    )


def is_known(training_table: str = "ratings") -> str:
    """Build a predicate that checks whether a row's user and movie each appear in the training table."""
    return f"""coalesce(user_id IN (SELECT user_id FROM {training_table})
    AND movie_id IN (SELECT movie_id FROM {training_table}), false)"""


def union_over_tables(template: str, *tables: str) -> str:
    """Substitute each table name for ``<set>`` in the template and combine the queries with ``UNION ALL``."""
    return " UNION ALL ".join(
        f"({template.replace('<set>', table)})" for table in tables
    )


def penalty(*lambdas: float) -> str:
    """Build a subquery with one ``lam`` row per regularization penalty."""
    return f"(SELECT CAST(unnest({list(lambdas)}) AS DOUBLE) AS lam)"


def effects(table: str = "ratings", penalties: str = penalty(5)) -> str:
    """Build the CTEs ``fitted``, ``mean``, ``movie_effects`` and ``user_effects``, with effects for each penalty."""
    return f"""
    fitted AS {usable(table)},
    mean AS (SELECT avg(rating) AS mu FROM fitted),
    movie_effects AS (
        SELECT lam, mu, movie_id, count(*) AS n_i, sum(rating - mu) / (count(*) + lam) AS b_i
        FROM fitted, mean, {penalties} GROUP BY lam, mu, movie_id),
    user_effects AS (
        SELECT lam, user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
        FROM fitted JOIN movie_effects USING (movie_id) GROUP BY lam, user_id)"""


def scored(table: str = "test_ratings") -> str:
    """Build a subquery that inner-joins a table's usable rows to their movie and user :func:`effects`."""
    return f"(SELECT * FROM {usable(table)} JOIN movie_effects USING (movie_id) JOIN user_effects USING (user_id, lam))"


def curve(
    prediction_expr: str,
    training_table: str = "ratings",
    holdout_table: str = "test_ratings",
) -> str:
    """Build a query for the holdout RMSE of a prediction expression at each penalty in the grid."""
    return f"""
    WITH {effects(training_table, PENALTY_GRID)},
    errors AS (
        SELECT lam, count(rating) AS n_scored, sqrt(avg(pow(rating - ({prediction_expr}), 2))) AS rmse
        FROM {PENALTY_GRID} LEFT JOIN {scored(holdout_table)} USING (lam) GROUP BY lam)
    SELECT *, {is_best('lam')} AS is_best FROM errors"""


def min_rmse_row(curve_sql: str) -> str:
    """Build a subquery that selects the row with the lowest RMSE from a tuning curve."""
    return f"(SELECT lam, n_scored, rmse FROM ({curve_sql}) ORDER BY is_best DESC, lam LIMIT 1)"


def is_best(param_col: str) -> str:
    """Build a predicate that flags the row with the lowest ``rmse``, breaking ties by the smallest ``param_col``."""
    return f"rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 12) NULLS LAST, {param_col}) = 1"


def parse_bigint(expr: str) -> str:
    """Build an expression that parses a string as a 64-bit integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS BIGINT) END"


PARSED_RATING_LINES = f"""(
    SELECT line_no, {parse_bigint('fields[1]')} AS user_id, {parse_bigint('fields[2]')} AS movie_id,
        CASE WHEN regexp_full_match(fields[3], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
            THEN TRY_CAST(fields[3] AS DOUBLE) END AS rating,
        {parse_bigint('fields[4]')} AS rated_at, CASE WHEN fields IS NULL THEN raw_line END AS bad_line
    FROM (SELECT *, CASE WHEN len(string_split(raw_line, '::')) = 4 THEN string_split(raw_line, '::') END AS fields
          FROM rating_lines))"""

PARSED_MOVIE_LINES = f"""(
    SELECT {parse_bigint('fields[1]')} AS movie_id, coalesce(fields[2], '') AS title,
        coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT string_split(raw_line, '::') AS fields FROM movie_lines))"""
