"""Typed loaders for the click logs, dimensions and audience profiles.

Every table is read with an explicit schema (no inference, so a malformed file
fails fast instead of silently changing types).  Loaders return a
:class:`Loaded` pair: the rows that pass the table's guard and the rows set
aside, so a job can land both.  The guards reproduce the text source's
field-count rule: a row is kept only when its last required field is present.

Tables live as ``<base_dir>/<name>.parquet``; tab-separated text with one
header line per file is read by :func:`read_tsv`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsift.functions import param_keys, parse_click_time, query_terms

_ACTIVITY = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "impression",
                T.StructType(
                    [
                        T.StructField("timeStampInSeconds", T.IntegerType()),
                        T.StructField("gender", T.IntegerType()),
                        T.StructField("extGender", T.IntegerType()),
                        T.StructField("adId", T.LongType()),
                    ]
                ),
            )
        ]
    )
)
_DEMOGRAPHICS = T.ArrayType(
    T.StructType(
        [
            T.StructField("lastModifiedTimeInSeconds", T.IntegerType()),
            T.StructField("genderId", T.IntegerType()),
        ]
    )
)


_FLAT_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, ..."`` text (importable without a session)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _FLAT_TYPES[type_name]))
    return T.StructType(fields)


# Stored schemas of the project's tables, in file order.
SCHEMAS: dict[str, T.StructType] = {
    "impressions": _schema(
        "search_id bigint, ad_id bigint, position int, object_type int, hist_ctr double, is_click int"
    ),
    "searches": _schema(
        "search_id bigint, search_date string, ip_id bigint, user_id bigint, is_user_logged_on int, "
        "search_query string, location_id bigint, category_id bigint, search_params string"
    ),
    "ads": _schema(
        "ad_id bigint, location_id bigint, category_id bigint, params string, price double, "
        "title string, is_context int"
    ),
    "users": _schema(
        "user_id bigint, user_agent_id bigint, user_agent_os_id bigint, user_device_id bigint, "
        "user_agent_family_id bigint"
    ),
    "categories": _schema(
        "category_id bigint, level int, parent_category_id bigint, subcategory_id bigint"
    ),
    "locations": _schema("location_id bigint, level int, region_id bigint, city_id bigint"),
    "visits": _schema("user_id bigint, ip_id bigint, ad_id bigint, view_date string"),
    "phone_requests": _schema(
        "user_id bigint, ip_id bigint, ad_id bigint, phone_request_date string"
    ),
    "train_sample": _schema(
        "id bigint, objectType int, isClick int, searchID bigint, adID bigint, position int, histctr double"
    ),
    "profiles": T.StructType(
        [
            T.StructField("userId", T.LongType()),
            T.StructField("clicks", _ACTIVITY),
            T.StructField("actions", _ACTIVITY),
            T.StructField("tapActions", _ACTIVITY),
            T.StructField("demographics", _DEMOGRAPHICS),
        ]
    ),
    "documents": _schema("doc_id bigint, text string, lang string, source string, n_chars bigint"),
    "labels": _schema("doc_id bigint, quality int, toxic int"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def version_of(spark: SparkSession, base_dir: str, names: list[str]) -> int:
    """A number that changes when a file of these tables does.  Only the files' names, sizes and times are read."""
    paths = [f"{base_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def _tsv_fields(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table's columns as text.  Quotes are not special; empty fields are NULL."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[name].fields])
    return (
        spark.read.schema(text_schema)
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _typed(fields: DataFrame, name: str) -> DataFrame:
    typed = []
    for f in SCHEMAS[name].fields:
        if isinstance(f.dataType, T.StringType):
            typed.append(F.col(f.name))
        else:
            typed.append(F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name))
    return fields.select(*typed)


def read_tsv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read tab-separated text in a table's column order, one header line per file.

    All fields are read as text and cast without failing: an unreadable number
    becomes NULL instead of stopping the job.
    """
    return _typed(_tsv_fields(spark, path, name), name)


@dataclass(frozen=True)
class Loaded:
    """Rows kept by a loader's guard, and the rows it set aside."""

    rows: DataFrame
    quarantine: DataFrame

    def write(self, out_dir: str, mode: str = "errorifexists") -> None:
        """Land the typed table and its quarantine side by side."""
        self.rows.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/rows")
        self.quarantine.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/quarantine")


def _present(c: Column) -> Column:
    """Non-NULL and, once written as text, non-empty."""
    return c.isNotNull() & (c.cast("string") != "")


def guard(df: DataFrame, keep: Column) -> Loaded:
    """Split ``df`` by a keep condition; NULL conditions count as failing."""
    ok = F.coalesce(keep, F.lit(False))
    return Loaded(df.filter(ok), df.filter(~ok))


def min_fields_guard(df: DataFrame, min_fields: int) -> Column:
    """True when some field at 1-based position ``min_fields`` or later is present.

    This is what a line splitter that drops trailing empty fields enforces when
    it requires ``min_fields`` fields.  ``min_fields <= 1`` keeps every row that
    has any field at all; 0 keeps every row.
    """
    if min_fields <= 0:
        return F.lit(True)
    cols = df.columns[min_fields - 1 :]
    cond = F.lit(False)
    for name in cols:
        cond = cond | _present(F.col(name))
    return cond


def load_tsv(spark: SparkSession, path: str, name: str) -> Loaded:
    """Tab-separated text as a typed table; lines with fewer fields than the table has columns are set aside as text.

    Trailing empty fields don't count, so a kept line has its last column filled.
    """
    fields = _tsv_fields(spark, path, name)
    checked = guard(fields, min_fields_guard(fields, len(fields.columns)))
    return Loaded(_typed(checked.rows, name), checked.quarantine)


def load_impressions(df: DataFrame) -> Loaded:
    """Labeled impressions; rows without a click label are set aside."""
    return guard(df.select(*SCHEMAS["impressions"].names), F.col("is_click").isNotNull())


SEARCH_FIELDS = 9  # fields that a text line of a search must have


def load_searches(df: DataFrame, min_fields: int = SEARCH_FIELDS) -> Loaded:
    """Searches with parsed time, query-term set and parameter-key set."""
    checked = guard(df, min_fields_guard(df.select(*SCHEMAS["searches"].names), min_fields))

    def typed(rows: DataFrame) -> DataFrame:
        return rows.select(
            "search_id",
            parse_click_time("search_date").alias("search_ts"),
            "ip_id",
            "user_id",
            "is_user_logged_on",
            query_terms("search_query").alias("query_terms"),
            "location_id",
            "category_id",
            param_keys("search_params").alias("param_keys"),
        )

    return Loaded(typed(checked.rows), checked.quarantine)


def load_ads(df: DataFrame, guarded: bool = True) -> Loaded:
    """The ad catalogue with parameter keys; a missing price becomes 0."""
    checked = guard(df, F.col("is_context").isNotNull() | F.lit(not guarded))
    rows = checked.rows.select(
        "ad_id",
        "location_id",
        "category_id",
        param_keys("params").alias("param_keys"),
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        "title",
        "is_context",
    )
    return Loaded(rows, checked.quarantine)


def load_users(df: DataFrame, guarded: bool = True) -> Loaded:
    """User device attributes; the family is its own (fifth) column."""
    return guard(df.select(*SCHEMAS["users"].names), F.col("user_agent_family_id").isNotNull() | F.lit(not guarded))


def load_categories(df: DataFrame, guarded: bool = True) -> Loaded:
    """Category dimension; one table serves the search and the ad role."""
    return guard(df.select(*SCHEMAS["categories"].names), F.col("subcategory_id").isNotNull() | F.lit(not guarded))


def load_locations(df: DataFrame, guarded: bool = True) -> Loaded:
    """Location dimension; rows without a city fail the guard."""
    return guard(df.select(*SCHEMAS["locations"].names), F.col("city_id").isNotNull() | F.lit(not guarded))


def load_contacts(visits: DataFrame, phone_requests: DataFrame) -> Loaded:
    """Visits and phone requests as one event table tagged by ``kind``.

    Rows whose date text is NULL or empty are set aside; any other unreadable
    date gives a NULL ``ts`` and the row stays.
    """

    def tagged(df: DataFrame, kind: str, date_col: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            "user_id",
            "ip_id",
            "ad_id",
            F.col(date_col).alias("date_text"),
        )

    events = tagged(visits, "visit", "view_date").unionByName(
        tagged(phone_requests, "phone", "phone_request_date")
    )
    checked = guard(events, _present(F.col("date_text")))
    rows = checked.rows.select(
        "kind", "user_id", "ip_id", "ad_id", parse_click_time("date_text").alias("ts")
    )
    return Loaded(rows, checked.quarantine)


def scan_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five profile columns the audience jobs use, selected by name through SQL.

    Each call registers its own uniquely named view, so concurrent scans of
    different folders cannot see each other's table.
    """
    view = f"profiles_{uuid.uuid4().hex}"
    read_table(spark, base_dir, "profiles").createOrReplaceTempView(view)
    return spark.sql(f"SELECT userId, clicks, actions, tapActions, demographics FROM {view}")
