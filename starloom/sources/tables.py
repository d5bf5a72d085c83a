"""Input table schemas and helpers for reading and overwriting Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

STAR_SCHEMAS = {
    "dim_user": "user_sk bigint, user_id string, reviewer_name string",
    "dim_date": """
        date_id bigint, full_timestamp timestamp_ntz, review_date date, week_of_year int,
        year int, month int, day_of_month int, day_of_week_name string, hour int""",
    "dim_business": """
        business_gmap_id string, business_name string, description string, address string,
        url string, longitude double, latitude double, category string, price string,
        hours array<array<string>>, state string, business_sk bigint""",
    "fact_review": """
        user_id string, business_sk bigint, date_id bigint, rating double, has_response boolean,
        has_picture boolean, review_text string""",
}

SCHEMAS = {
    "raw_lines": "file_name string, line_no bigint, landed_at timestamp_ntz, line_text string",
    "review_records": """
        gmap_id string, user_id string, name string, review_time bigint, rating double,
        text string, pics array<struct<url: array<string>>>,
        resp struct<time: bigint, text: string>, state string, loaded_at timestamp_ntz""",
    "business_records": """
        record_no bigint, gmap_id string, name string, description string, address string,
        url string, longitude double, latitude double, category array<string>, avg_rating double,
        num_of_reviews bigint, price string, hours array<array<string>>, state string,
        loaded_at timestamp_ntz""",
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "shop_users": "id bigint, name string, email string, created_at timestamp_ntz",
    "shop_products": """
        id bigint, name string, price decimal(10,2), stock int, created_at timestamp_ntz""",
    "shop_orders": """
        id bigint, user_id bigint, product_id bigint, quantity int, created_at timestamp_ntz""",
    "user_inserts": "insert_no bigint, name string, email string, created_at timestamp_ntz",
    "product_inserts": """
        insert_no bigint, name string, price string, stock bigint, created_at timestamp_ntz""",
    "order_inserts": """
        insert_no bigint, user_id bigint, product_id bigint, quantity bigint,
        created_at timestamp_ntz""",
    "delete_requests": """
        request_id bigint, user_id bigint, product_id bigint, requested_at timestamp_ntz""",
    **{f"stored_{name}": schema for name, schema in STAR_SCHEMAS.items()},
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that forces a static overwrite and a ``_SUCCESS`` marker."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def replace_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads the written table."""
    overwrite_writer(rows).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
