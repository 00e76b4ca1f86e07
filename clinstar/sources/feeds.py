"""Readers for the four hospital feeds and the three code lists.

Every reader declares its schema.  Flat feeds arrive as CSV with a header;
any text in them may hold line breaks, so a record may span lines and a file
is read by one task: large feeds should come as folders of files.  Encounter
documents arrive as a JSON array or as JSON Lines; extracts may also arrive
as Parquet.  CSV and JSON are read in PERMISSIVE mode with a corrupt-record
column, so malformed records are counted instead of failing the run or
vanishing.

``typed_*`` functions turn a feed as read into its landed form: activity
feeds get their patient number repaired to ten-digit text, and appointment
waits become whole minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinstar.functions.identifiers import repair_number
from clinstar.sources.schemas import read_schema

MALFORMED = "_malformed"
#: Settings that name the format of the flat feeds and of the encounter documents.
FORMAT, ENCOUNTERS_FORMAT = "spark.clinstar.feedFormat", "spark.clinstar.encountersFormat"

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "jsonl": "jsonl"}


def feed_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Conventional location of feed ``name`` in a drop folder."""
    return f"{source_dir.rstrip('/')}/{name}.{_EXTENSIONS[fmt]}"


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet",
              keep_malformed: bool = False) -> DataFrame:
    """Read one feed with its declared schema.

    With ``keep_malformed`` the text formats carry an extra ``_malformed``
    column holding the raw text of records that did not fit the schema
    (null for good records); Parquet files are typed by construction and get
    an all-null column so callers can treat formats alike.
    """
    schema = read_schema(feed, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        if keep_malformed:
            df = df.withColumn(MALFORMED, F.lit(None).cast("string"))
        return df
    if keep_malformed:
        schema = StructType(schema.fields + [StructField(MALFORMED, StringType(), True)])
    if fmt == "csv":
        reader = (spark.read.schema(schema)
                  .option("header", True)
                  .option("multiLine", True)
                  .option("escape", '"')
                  .option("mode", "PERMISSIVE")
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False)
                  .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                  .option("dateFormat", "yyyy-MM-dd"))
        if keep_malformed:
            reader = reader.option("columnNameOfCorruptRecord", MALFORMED)
        return reader.csv(path)
    if fmt in ("json", "jsonl"):
        reader = (spark.read.schema(schema)
                  .option("multiLine", fmt == "json")
                  .option("mode", "PERMISSIVE")
                  .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
                  .option("dateFormat", "yyyy-MM-dd"))
        if keep_malformed:
            reader = reader.option("columnNameOfCorruptRecord", MALFORMED)
        return reader.json(path)
    raise ValueError(f"unsupported feed format {fmt!r}")


def typed_patients(raw: DataFrame) -> DataFrame:
    """Patients keep every column as written; the file holds all ten digits."""
    return raw


def typed_encounters(raw: DataFrame) -> DataFrame:
    """Encounters with the patient number written as repaired ten-digit text."""
    return raw.withColumn("nhs_number", repair_number("nhs_number"))


def typed_lab_results(raw: DataFrame) -> DataFrame:
    return raw.withColumn("nhs_number", repair_number("nhs_number"))


def typed_appointments(raw: DataFrame) -> DataFrame:
    """Appointments with repaired numbers and waits as whole minutes.

    A wait with a fraction is truncated toward zero; values outside the INT
    range become null instead of failing the load.
    """
    return (raw.withColumn("nhs_number", repair_number("nhs_number"))
               .withColumn("wait_time_minutes", F.col("wait_time_minutes").try_cast("int")))


TYPERS = {
    "patients": typed_patients,
    "encounters": typed_encounters,
    "lab_results": typed_lab_results,
    "appointments": typed_appointments,
}


class Feeds:
    """The raw feeds and code lists of one drop folder.

    Each table is opened on first use, so a job that needs one feed lists
    and plans only that feed's files.
    """

    TABLES = ("patients", "encounters", "lab_results", "appointments",
              "diagnosis_codes", "formulary", "lab_panels", "drug_interactions")

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str | None = None,
                 encounters_fmt: str | None = None):
        if fmt is None:
            fmt = spark.conf.get(FORMAT, "parquet")
            encounters_fmt = encounters_fmt or spark.conf.get(ENCOUNTERS_FORMAT, None)
        self._spark = spark
        self._source_dir = source_dir
        self.formats = {name: fmt for name in self.TABLES}
        self.formats["encounters"] = encounters_fmt or fmt
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, fmt: str | None = None,
             encounters_fmt: str | None = None) -> "Feeds":
        """Feeds of ``source_dir`` named ``<feed>.<fmt>``.

        Encounter documents may use a different format (JSON) from the flat
        feeds (CSV); code lists use the flat format.  Without ``fmt`` the
        settings ``spark.clinstar.feedFormat`` and
        ``spark.clinstar.encountersFormat`` decide, Parquet by default.
        """
        return cls(spark, source_dir, fmt, encounters_fmt)

    def read(self, name: str, keep_malformed: bool = False) -> DataFrame:
        fmt = self.formats[name]
        return read_feed(self._spark, feed_path(self._source_dir, name, fmt), name, fmt,
                         keep_malformed)

    def replaced(self, tables: dict[str, DataFrame]) -> "Feeds":
        """These feeds, with ``tables`` in place of those of the same name."""
        other = Feeds(self._spark, self._source_dir, self.formats["patients"],
                      self.formats["encounters"])
        other._opened = self._opened | tables
        return other

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.read(name)
        return self._opened[name]

    patients = property(lambda self: self.table("patients"))
    encounters = property(lambda self: self.table("encounters"))
    lab_results = property(lambda self: self.table("lab_results"))
    appointments = property(lambda self: self.table("appointments"))
    diagnosis_codes = property(lambda self: self.table("diagnosis_codes"))
    formulary = property(lambda self: self.table("formulary"))
    lab_panels = property(lambda self: self.table("lab_panels"))
    drug_interactions = property(lambda self: self.table("drug_interactions"))

    def typed(self, name: str) -> DataFrame:
        """Feed ``name`` in its landed form (numbers repaired)."""
        return TYPERS[name](self.table(name))
