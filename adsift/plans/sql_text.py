"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

The jobs are Spark plans; these independent SQL statements state what each
job returns, over views named after the stored tables, and the tests compare
the two.
"""

from __future__ import annotations


def query_terms(col: str) -> str:
    """Sorted distinct pieces longer than one character."""
    return f"list_sort(list_distinct(list_filter(string_split(coalesce({col}, ''), ' '), lambda p: length(p) > 1)))"


def param_keys(col: str) -> str:
    """Sorted distinct digit runs followed by a colon."""
    return f"list_sort(list_distinct(regexp_extract_all(coalesce({col}, ''), '([0-9]+):', 1)))"


def click_time(col: str) -> str:
    """yyyy-MM-dd HH:mm:ss[.f] as a timestamp, NULL for anything else."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
    return (
        f"CASE WHEN NOT regexp_full_match(coalesce({col}, ''), '{pattern}') THEN NULL "
        f"WHEN contains({col}, '.') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S.%f') "
        f"ELSE try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def score_order(col: str = "score", descending: bool = False) -> str:
    """ORDER BY keys: the score, then the term."""
    return f"{col}{' DESC' if descending else ''}, term"


def dice(a: str, b: str) -> str:
    """Character Dice similarity of two texts; 0 for a NULL or empty side."""
    overlap = (
        f"list_sum(list_transform(list_distinct(string_split({a}, '')), lambda ch: "
        f"least(length({a}) - length(replace({a}, ch, '')), length({b}) - length(replace({b}, ch, '')))))"
    )
    return (
        f"CASE WHEN {a} IS NULL OR {b} IS NULL OR length({a}) = 0 OR length({b}) = 0 THEN 0.0 "
        f"ELSE 2.0 * {overlap} / (length({a}) + length({b})) END"
    )


def chi_square(docs: str, min_support: int) -> str:
    """Element-count chi-square over ``docs`` (label, tokens), every class summed."""
    return f"""
WITH docs AS ({docs}),
elems AS (
  SELECT label, unnest(tokens) AS term, 1 AS is_token FROM docs
  UNION ALL SELECT label, label AS term, 0 AS is_token FROM docs),
tot AS (SELECT count(*)::DOUBLE AS n FROM elems),
cls AS (SELECT label, count(*)::DOUBLE AS c FROM docs GROUP BY label),
tt AS (SELECT term, count(*)::DOUBLE AS t FROM elems GROUP BY term),
cell AS (SELECT term, label, count(*)::DOUBLE AS a FROM elems WHERE is_token = 1 GROUP BY term, label),
terms AS (SELECT DISTINCT term FROM cell WHERE term <> ''),
grid AS (
  SELECT terms.term, cls.c, tt.t, coalesce(cell.a, 0) AS a
  FROM terms JOIN tt ON tt.term = terms.term CROSS JOIN cls
  LEFT JOIN cell ON cell.term = terms.term AND cell.label = cls.label
  WHERE tt.t > {min_support})
SELECT term, sum(CASE WHEN c * (n - c) * t * (n - t) = 0 THEN 0.0
                      ELSE n * (a * n - c * t) ** 2 / (c * (n - c) * t * (n - t)) END ORDER BY c, a) AS score
FROM grid CROSS JOIN tot GROUP BY term
"""


def chi_square_doc_freq(docs: str, min_support: int) -> str:
    """Document-frequency chi-square over ``docs`` (label, tokens)."""
    return f"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, label,
         list_distinct(list_filter(tokens, lambda x: x <> '')) AS terms FROM ({docs})),
pairs AS (SELECT doc, label, unnest(terms) AS term FROM docs),
tot AS (SELECT count(*)::DOUBLE AS n FROM pairs),
cls AS (SELECT label, count(*)::DOUBLE AS c FROM pairs GROUP BY label),
tt AS (SELECT term, count(*)::DOUBLE AS t FROM pairs GROUP BY term),
cell AS (SELECT term, label, count(*)::DOUBLE AS a FROM pairs GROUP BY term, label),
grid AS (
  SELECT tt.term, cls.c, tt.t, coalesce(cell.a, 0) AS a
  FROM tt CROSS JOIN cls LEFT JOIN cell ON cell.term = tt.term AND cell.label = cls.label
  WHERE tt.t > {min_support})
SELECT term, sum(CASE WHEN c * (n - c) * t * (n - t) = 0 THEN 0.0
                      ELSE n * (a * n - c * t) ** 2 / (c * (n - c) * t * (n - t)) END ORDER BY c, a) AS score
FROM grid CROSS JOIN tot GROUP BY term
"""


def user_key(col: str = "userId") -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'unknown')"


def activity_fold(col: str) -> str:
    """Struct (last, gender, ads) folded over an activity array in stored order."""
    ts = "CAST(coalesce(e.impression.timeStampInSeconds, 0) AS BIGINT)"
    return f"""list_reduce(
  list_filter(coalesce({col}, []), lambda e: e IS NOT NULL AND e.impression IS NOT NULL),
  lambda acc, e: CASE WHEN ({ts} > acc.last AND e.impression.gender IS NOT NULL) OR e.impression.extGender IS NOT NULL
                      THEN {{'last': {ts}, 'gender': coalesce(e.impression.gender, e.impression.extGender),
                            'ads': CASE WHEN e.impression.adId IS NOT NULL THEN list_prepend(e.impression.adId, acc.ads)
                                        ELSE acc.ads END}}
                      ELSE acc END,
  {{'last': CAST(0 AS BIGINT), 'gender': CAST(NULL AS INTEGER), 'ads': CAST([] AS BIGINT[])}})"""


def latest_demographic(col: str = "demographics") -> str:
    """genderId of the first usable record with the greatest positive time."""
    usable = (
        f"list_filter(coalesce({col}, []), lambda d: d IS NOT NULL AND d.genderId IS NOT NULL "
        f"AND coalesce(d.lastModifiedTimeInSeconds, 0) > 0)"
    )
    latest = f"list_max(list_transform({usable}, lambda d: d.lastModifiedTimeInSeconds))"
    return f"(list_filter({usable}, lambda d: d.lastModifiedTimeInSeconds = {latest}))[1].genderId"
