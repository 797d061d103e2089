"""Column layouts shared by the jobs."""

from pyspark.sql import types as T

# The exact first line every order CSV delivery must carry: id, uuid, goods title, order
# time, quantity, buyer's full name and e-mail, in this order.
EXPECTED_ORDER_HEADER = "id заказа,uuid заказа,название товара,дата заказа,количество,ФИО,email"

# Names the seven order CSV columns take, by position.
ORDER_COLUMNS = ["id", "uuid", "good_title", "date", "amount", "username", "email"]

# Declared types of the order CSV columns (no inference).
ORDER_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("good_title", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
])

# The same declared schema as DDL text, for ``from_csv``.
ORDER_CSV_DDL = ("id BIGINT, uuid STRING, good_title STRING, date TIMESTAMP_NTZ, amount INT, username STRING, "
                 "email STRING")

# One order line with its position in its delivery.
ORDER_LINE_COLUMNS = ["file_id", "line_no"] + ORDER_COLUMNS

# The compiled orders dataset.
DATASET_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("good_title", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("payment_status", T.BooleanType()),
    T.StructField("total_price", T.DoubleType()),
    T.StructField("amount", T.IntegerType()),
])
DATASET_COLUMNS = [f.name for f in DATASET_SCHEMA.fields]

# The keyed target table: the dataset plus the time a row was first inserted; key ``uuid``.
TARGET_SCHEMA = T.StructType(DATASET_SCHEMA.fields + [T.StructField("last_modified_at", T.TimestampNTZType())])
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]
TARGET_KEY = "uuid"

# The regional statistics series, one row per date and region.
SERIES_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("infected", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("dead", T.LongType()),
    T.StructField("region", T.StringType()),
])
SERIES_COLUMNS = [f.name for f in SERIES_SCHEMA.fields]

# A series extract as published, with the fetch day it belongs to.
SNAPSHOT_SCHEMA = T.StructType(SERIES_SCHEMA.fields + [T.StructField("snapshot_date", T.DateType())])

# Regions above this population are country or macro-region aggregates, not regions.
MAX_REGION_POPULATION = 25_000_000

# Catalog category of the open-data Wi-Fi datasets and the caption marker they carry.
WIFI_CATEGORY = 121
WIFI_MARKER = "wi-fi"

ALERT_SCHEMA = T.StructType([
    T.StructField("input", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("message", T.StringType()),
])
