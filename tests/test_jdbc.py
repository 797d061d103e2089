"""The JDBC merge statement (the database round trip itself needs a database to run against)."""

from __future__ import annotations

from feedmart.sinks.jdbc import merge_statement


def test_merge_updates_only_the_status_and_stamps_inserts():
    sql = merge_statement("orders_target", "orders_staging")
    assert sql.startswith('MERGE INTO orders_target t USING orders_staging s ON t."uuid" = s."uuid" ')
    assert 'WHEN MATCHED THEN UPDATE SET "payment_status" = s."payment_status" ' in sql
    inserted = sql.split("WHEN NOT MATCHED THEN INSERT (")[1].split(")")[0]
    assert inserted.split(", ") == ['"uuid"', '"name"', '"age"', '"good_title"', '"date"', '"payment_status"',
                                    '"total_price"', '"amount"', '"last_modified_at"']
    assert sql.endswith("?)")
