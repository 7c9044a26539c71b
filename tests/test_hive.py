"""Tests for Hive text tables, using Hive's SerDe and Spark's SQL parser without a metastore."""

from collections import Counter
from unittest.mock import MagicMock

import pytest

from labelyard import plans, session
from labelyard.storage.text_table import SERDE_PROPERTIES
from labelyard.storage.warehouse import Warehouse
from tests.comparison import run_reference_sql, collect_row_counts


def test_labels_round_trip_through_hive_serde(spark, messy):
    jvm = spark._jvm
    properties = spark._jvm.java.util.Properties()
    columns = {
        "columns": "file_name,class,points",
        "columns.types": "string:string:string",
    }
    for key, value in (SERDE_PROPERTIES | columns).items():
        properties.setProperty(key, value)
    serde = jvm.org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe()
    serde.initialize(spark._jsc.hadoopConfiguration(), properties)

    def deserialize_line(line: str) -> tuple:
        row = serde.deserialize(jvm.org.apache.hadoop.io.Text(line))
        return tuple(
            field and field.toString() for field in map(row.getField, range(3))
        )

    lines_df = plans.warehouse_text_tables(spark, messy).filter(
        "table_name = 'unvalid'"
    )
    actual_counts = Counter()
    for (_, line), count in collect_row_counts(lines_df).items():
        actual_counts[deserialize_line(line)] += count
    assert actual_counts == collect_row_counts(run_reference_sql("export_all", messy))


@pytest.mark.parametrize("has_hive", [False, True])
def test_tables_are_created_only_in_a_hive_catalog(
    spark, tidy, root, monkeypatch, has_hive
):
    executed = []
    monkeypatch.setattr(Warehouse, "has_hive_catalog", has_hive)
    monkeypatch.setattr(
        Warehouse, "define", lambda _, table, *ddl: executed.extend(ddl)
    )
    plans.warehouse_text_tables(spark, tidy, Warehouse(spark, root, "yard"))

    scripts = [
        (root / f"hive/{table}.hql").read_text() for table in ("labels", "unvalid")
    ]
    statements = [
        statement for script in scripts for statement in script.split(";\n")[1:-1]
    ]
    assert executed == (statements if has_hive else [])
    assert statements[0].startswith(
        "CREATE EXTERNAL TABLE IF NOT EXISTS `yard_text`.`labels`"
    )
    assert statements[0].endswith(
        f"STORED AS TEXTFILE\nLOCATION 'file:{root}/hive/labels/20240528'"
    )
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)


@pytest.mark.parametrize("hive", [False, True])
def test_hive_flag_enables_hive_support(monkeypatch, hive):
    monkeypatch.setattr(session, "SparkSession", mock_session := MagicMock())
    session.build_session(hive=hive)
    assert mock_session.builder.appName().config().enableHiveSupport.called == hive
