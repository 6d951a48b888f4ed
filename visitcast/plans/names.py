"""Jobs that load and rank given-name statistics."""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    crc32,
    expr,
    lit,
    regexp_extract,
)

from visitcast.functions.columns import total
from visitcast.functions.delimited import LineFormat
from visitcast.operators.names import least_common, most_common, top_names_by_year
from visitcast.plans.steps import log, step
from visitcast.sources.archives import MEMBER_KEY, UnpackResult, unpack_archives
from visitcast.sources.datasets import Dataset, read_qualified_table
from visitcast.sources.tables import read_table
from visitcast.sources.text import parse_valid_files, load_good_lines, load_whole_files
from visitcast.workspace import (
    checkpoint_dataframe,
    make_unique_path,
    create_small_dataframe,
    make_unique_name,
)

# Each year file is named after its birth year and has one line per name and gender.
NAME_SCHEMA = "name:string,gender:string,count:integer"
NAME_FORMAT = LineFormat.declare(NAME_SCHEMA)
YEAR_FILE_PATTERN = r"yob({year})\.txt"
YEAR_PATTERN = "[0-9]{4}"

RANKED_YEAR = 2010
NUM_RANKED_NAMES = 5
REJECTED_FILES = "refused_files"

_YEAR_PATH_PATTERN = YEAR_FILE_PATTERN.format(year=YEAR_PATTERN) + r"\z"


def unpack_year_files(
    archives: DataFrame, year: int | str = YEAR_PATTERN
) -> UnpackResult:
    """Extract year files from zip archives, adding ``birth_year`` to both the rows and the report."""
    pattern = YEAR_FILE_PATTERN.format(year=year)
    birth_year = regexp_extract("member", pattern, 1).cast("int")
    return unpack_archives(archives, pattern, NAME_FORMAT, {"birth_year": birth_year})


def rank_archived_names(
    archives: DataFrame, errors_path: str, year: int = RANKED_YEAR
) -> DataFrame:
    """Load a year's files into a temporary dataset and rank the most common female and least common male names.

    Rejected members and unreadable archives are listed in ``errors_path``, which is kept after the dataset is dropped.
    """
    spark = archives.sparkSession
    with step("create the dataset"):
        dataset = Dataset.create_fresh(spark, "names", f"Given names of {year}")
    try:
        with step("unpack and validate the archives"):
            unpacked = unpack_year_files(archives, year)
            unpacked.faults.write.parquet(errors_path)
            log.info(
                "Refused members and unreadable archives are listed in %s", errors_path
            )
        with step("write the table"):
            names_df = dataset.write(
                f"names_{year}", unpacked.rows.select(NAME_FORMAT.names)
            )
        with step("rank the names"):
            most_common_df = most_common(names_df, "F", NUM_RANKED_NAMES).withColumn(
                "ranking", lit("most_common")
            )
            least_common_df = least_common(names_df, "M", NUM_RANKED_NAMES).withColumn(
                "ranking", lit("least_common")
            )
            return checkpoint_dataframe(
                most_common_df.union(least_common_df).select(
                    "ranking", "place", "name", "count"
                )
            )
    finally:
        with step("drop the dataset"):
            dataset.drop()


def names_load_and_rank(
    spark: SparkSession, data_dir: str, year: int = RANKED_YEAR
) -> DataFrame:
    """Load one year from the downloaded archives, rank its names, and drop the temporary dataset."""
    return rank_archived_names(
        read_table(spark, data_dir, "name_archives"),
        make_unique_path(spark, "name_faults"),
        year,
    )


def load_zip_member(
    spark: SparkSession, data_dir: str, dataset: Dataset | None = None
) -> DataFrame:
    """Load all archived year files into the ``names`` table and return the load status and counts per member."""
    dataset = dataset or Dataset.create_fresh(
        spark, "names", "Given names from archives"
    )
    unpacked = unpack_year_files(read_table(spark, data_dir, "name_archives"))
    names_df = dataset.write("names", unpacked.rows)
    report_df = dataset.write("names_report", unpacked.report)
    counts_df = names_df.groupBy(*MEMBER_KEY).agg(
        count("*").alias("rows_loaded"), total("count").alias("births")
    )
    return (
        report_df.join(counts_df, list(MEMBER_KEY), "left")
        .select("archive_id", "member", "birth_year", "status", "rows_loaded", "births")
        .fillna(0, ["rows_loaded", "births"])
    )


def load_csv(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset | None = None,
    mode: str = "create",
) -> DataFrame:
    """Load text files with no malformed lines into the ``names`` table and return its rows."""
    dataset = dataset or Dataset.create_fresh(
        spark, "names", "Given names from text files"
    )
    return load_whole_files(
        read_table(spark, data_dir, "name_lines"), NAME_FORMAT, dataset, "names", mode
    ).rows


def names_load_quarantine(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset | None = None,
    mode: str = "create",
) -> DataFrame:
    """Load valid lines from the text files, quarantine the rest, and return each line's validation status."""
    dataset = dataset or Dataset.create_fresh(
        spark, "names", "Given names from text files"
    )
    valid_df, quarantined_df = load_good_lines(
        read_table(spark, data_dir, "name_lines"), NAME_FORMAT, dataset, "names", mode
    )
    accepted_df = valid_df.select(
        "file_path", "line_no", lit("ok").alias("verdict"), *NAME_FORMAT.names
    )
    rejected_df = quarantined_df.select(
        "file_path", "line_no", col("line_fault").alias("verdict")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def load_year_tables(
    lines_df: DataFrame, line_format: LineFormat, dataset: Dataset
) -> None:
    """Append each valid year file to its ``names<year>`` table; reject invalid files in full and report them.

    All years are written in a single pass. A year's table is created even if all of its files are rejected.
    """
    table_name_col = concat(
        lit("names"), regexp_extract("file_path", _YEAR_PATH_PATTERN, 1)
    ).alias("table_name")
    year_lines_df = lines_df.filter(col("file_path").rlike(_YEAR_PATH_PATTERN))
    columns_by_table = {
        name: line_format.names
        for (name,) in year_lines_df.select(table_name_col).distinct().collect()
    }
    valid_df, rejected_df = parse_valid_files(year_lines_df, line_format)
    dataset.report(REJECTED_FILES, rejected_df.select(table_name_col, "*"), "append")
    dataset.write_split(valid_df, table_name_col, columns_by_table, "append")


def summarise_year_tables(dataset: Dataset) -> DataFrame:
    """Return each year table's schema, row and rejected file counts, and most common female and least common male name."""
    table_names = [
        name
        for name in dataset.table_names()
        if re.fullmatch(f"names{YEAR_PATTERN}", name)
    ]
    tables = {name: dataset.table(name) for name in table_names}
    schemas = [
        (name, ",".join(map(":".join, df.dtypes))) for name, df in tables.items()
    ]
    dfs = [
        create_small_dataframe(
            dataset.spark, schemas, "table_name STRING, table_schema STRING"
        ),
        create_small_dataframe(
            dataset.spark, [], "name STRING, gender STRING, count BIGINT"
        ),
        dataset.table(REJECTED_FILES).select("table_name", lit(False).alias("loaded")),
        *(
            df.withColumns({"table_name": lit(name), "loaded": lit(True)})
            for name, df in tables.items()
        ),
    ]
    grouped_by_table = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    ).groupBy("table_name")
    return grouped_by_table.agg(
        F.max("table_schema").alias("table_schema"),
        count_if("loaded").alias("row_count"),
        count_if(~col("loaded")).alias("refused_files"),
        expr(
            "min(struct(count IS NULL, -count, name, count)) FILTER (WHERE gender = 'F') AS most"
        ),
        expr("min(struct(count, name)) FILTER (WHERE gender = 'M') AS least"),
    ).select(
        "table_name",
        lit(dataset.description()).alias("description"),
        "table_schema",
        "row_count",
        "refused_files",
        *(
            col(prefix)[field].alias(f"{prefix}_common_{field}")
            for prefix in ("most", "least")
            for field in ("name", "count")
        ),
    )


def names_catalog_job(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    description: str = "Name registers",
    schema: str = NAME_SCHEMA,
    warehouse: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Append the year files to a persistent dataset with one table per year and summarise its tables.

    Files are hash-partitioned by path into ``loads`` batches. Each batch looks up the dataset by name, as a
    later run would. The description is only set by the batch that creates the dataset.
    """
    dataset_name = dataset or make_unique_name("name_registers")
    lines_df = read_table(spark, data_dir, "name_lines")
    for batch_id in range(loads):
        with step(f"load {batch_id + 1} of {loads}"):
            batch_description = f"Load {batch_id + 1}" if batch_id else description
            output_dataset = Dataset.create(
                spark, dataset_name, batch_description, warehouse, exist_ok=True
            )
            load_year_tables(
                lines_df.filter(crc32("file_path") % loads == batch_id),
                LineFormat.declare(schema),
                output_dataset,
            )
    return summarise_year_tables(Dataset.open(spark, dataset_name, warehouse))


def names_most_common(
    spark: SparkSession,
    data_dir: str,
    year: int = RANKED_YEAR,
    gender: str = "F",
    table: str | None = None,
) -> DataFrame:
    """Return the five rows with the most births for a year and gender.

    If ``table`` is given as ``dataset.table``, rank it instead, reading from the catalog with ``data_dir`` as a fallback.
    """
    return most_common(
        _names_to_rank(spark, data_dir, year, table), gender, NUM_RANKED_NAMES
    ).drop("place")


def names_least_common(
    spark: SparkSession,
    data_dir: str,
    year: int = RANKED_YEAR,
    gender: str = "M",
    table: str | None = None,
) -> DataFrame:
    """Return the five rows with the fewest births for a year and gender.

    If ``table`` is given as ``dataset.table``, rank it instead, reading from the catalog with ``data_dir`` as a fallback.
    """
    return least_common(
        _names_to_rank(spark, data_dir, year, table), gender, NUM_RANKED_NAMES
    ).drop("place")


def names_top_by_year(
    spark: SparkSession, data_dir: str, k: int = NUM_RANKED_NAMES
) -> DataFrame:
    """Return the top ``k`` names per year and gender across all districts, with their previous year's rank."""
    return top_names_by_year(read_table(spark, data_dir, "name_counts"), k)


def _names_to_rank(
    spark: SparkSession, data_dir: str, year: int, table: str | None
) -> DataFrame:
    if table:
        return read_qualified_table(spark, table, data_dir)
    names_df = read_table(spark, data_dir, "name_counts")
    return names_df.filter(col("birth_year") == year).withColumnRenamed(
        "name_count", "count"
    )
