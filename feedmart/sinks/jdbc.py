"""Publish the partial upsert into a relational table over JDBC in one transaction.

The source rows are written in parallel to a staging table. One MERGE statement, run in a
single transaction on the database, then inserts new keys (stamped with the load time) and
changes only the payment status of existing ones. Readers see the old or the new target,
never a mix, and a failed merge is rolled back and leaves the target unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedmart.schemas import TARGET_COLUMNS, TARGET_KEY

# Column types of the target when it has to be created.
TARGET_DDL = {
    "uuid": "VARCHAR(64) NOT NULL PRIMARY KEY",
    "name": "VARCHAR(32000)",
    "age": "INTEGER",
    "good_title": "VARCHAR(32000)",
    "date": "TIMESTAMP",
    "payment_status": "BOOLEAN",
    "total_price": "DOUBLE PRECISION",
    "amount": "INTEGER",
    "last_modified_at": "TIMESTAMP",
}


def merge_statement(target: str, staging: str, key: str = TARGET_KEY,
                    update_columns: tuple = ("payment_status",)) -> str:
    """The MERGE that applies ``staging`` to ``target``; the load time is its one parameter."""
    inserted = [c for c in TARGET_COLUMNS if c != "last_modified_at"]
    quoted = ", ".join(f'"{c}"' for c in inserted)
    values = ", ".join(f's."{c}"' for c in inserted)
    updates = ", ".join(f'"{c}" = s."{c}"' for c in update_columns)
    return (f'MERGE INTO {target} t USING {staging} s ON t."{key}" = s."{key}" '
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f'WHEN NOT MATCHED THEN INSERT ({quoted}, "last_modified_at") VALUES ({values}, ?)')


def _connection(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def jdbc_upsert(spark: SparkSession, source: DataFrame, url: str, target: str, as_of: dt.datetime,
                properties: dict | None = None, staging: str | None = None) -> None:
    """Stage ``source`` (unique, non-null uuids; check them first) and merge it into ``target``."""
    props = dict(properties or {})
    staging = staging or f"{target}_staging"
    source.select(*[c for c in TARGET_COLUMNS if c != "last_modified_at"]).write.mode("overwrite").jdbc(
        url, staging, properties=props)
    conn = _connection(spark, url, props)
    try:
        conn.setAutoCommit(False)
        meta = conn.getMetaData()
        exists = meta.getTables(None, None, target.upper(), None).next() or meta.getTables(None, None, target, None).next()
        if not exists:
            columns = ", ".join(f'"{c}" {TARGET_DDL[c]}' for c in TARGET_COLUMNS)
            conn.createStatement().executeUpdate(f"CREATE TABLE {target} ({columns})")
        statement = conn.prepareStatement(merge_statement(target, staging))
        jvm = spark.sparkContext._jvm
        statement.setTimestamp(1, jvm.java.sql.Timestamp.valueOf(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")))
        statement.executeUpdate()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
