"""Tests that storage layouts preserve rows and optimize reads, and approximate statistics stay within error bounds."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, year

from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.operators import profiling
from tillhouse.plans import layout, quality
from tillhouse.sources.layout import (
    cluster_rows,
    compact_folder,
    read_partition,
    write_partitioned_by_value,
    write_with_bloom_filter,
)
from tillhouse.sources.tables import SCHEMAS, read_table


def test_each_format_uses_expected_compression_codec(spark, awkward_data, output):
    layout.format_roundtrip(spark, awkward_data, output=output, codecs={"orc": "zlib"})
    extensions = {path.name.split("c000")[1] for path in list_data_files(output)}
    assert extensions == {
        ".csv.gz",
        ".json",
        ".snappy.avro",
        ".zlib.orc",
        ".snappy.parquet",
    }


def test_writes_one_partition_per_department(spark, awkward_data, output):
    staff_df = read_table(spark, awkward_data, "staff_feed")
    assert_same_rows(
        write_partitioned_by_value(staff_df, output, "department"), staff_df
    )
    departments = [
        department
        for (department,) in collect_sorted_rows(
            staff_df.select("department").distinct()
        )
    ]
    assert len({path.parent for path in list_data_files(output)}) == len(departments)

    for department in [*departments, "Absent"]:
        partition_df = read_partition(
            spark, output, SCHEMAS["staff_feed"], "department", department
        )
        assert_same_rows(
            partition_df, staff_df.where(col("department").eqNullSafe(department))
        )
        assert len({os.path.dirname(path) for path in partition_df.inputFiles()}) <= 1


def test_bucketed_tables_join_without_shuffle(spark, sample_data):
    totals_df = layout.colocated_order_tables(spark, sample_data, buckets=3)
    assert "Exchange" not in get_physical_plan(totals_df)
    assert_same_rows(totals_df, layout.colocated_order_tables(spark, sample_data))


def test_compaction_reports_fewer_files_and_preserves_source(
    spark, sample_data, output
):
    row_count = layout.compact_files(
        spark, sample_data, output=output, file_bytes=40_000
    ).count()
    after, before = (
        spark.read.parquet(f"{output}/compaction_report").orderBy("state").collect()
    )
    assert before.rows == after.rows == row_count
    assert before.files == len(list_data_files(f"{output}/sales_by_month"))
    assert (
        1
        < after.files
        == len(list_data_files(f"{output}/sales_compacted"))
        < before.files
    )


def test_compaction_preserves_partitioning_and_splits_skewed_partition(spark, tmp_path):
    df = spark.range(0, 30_000, 1, 20).selectExpr(
        "xxhash64(id) AS id", "int(IF(id % 2 = 0, 0, id % 5)) AS day"
    )
    df.write.partitionBy("day").parquet(f"{tmp_path}/old")
    before, after = compact_folder(
        spark,
        f"{tmp_path}/old",
        f"{tmp_path}/new",
        file_bytes=60_000,
        partition_by=["day"],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/new"), df)
    assert after.files <= before.files / 10
    assert len(list_data_files(f"{tmp_path}/new/day=0")) > 1


def test_compaction_rejects_overlapping_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        compact_folder(
            spark, str(tmp_path / "sales" / "small"), str(tmp_path / "sales")
        )


def test_clustering_preserves_rows(spark, awkward_data):
    clustered_df = layout.cluster_two_columns(spark, awkward_data).drop("file_no")
    assert_same_rows(
        clustered_df,
        read_table(spark, awkward_data, "retail_orders").select(*clustered_df.columns),
    )


@pytest.mark.parametrize(
    "columns", [["customer", "time"], ["customer", "time", "city"]]
)
def test_clustering_enables_data_skipping_on_each_column(spark, columns):
    df = spark.range(20_000).selectExpr(
        "IF(id % 7 = 0, 5, xxhash64(id)) AS customer",
        "timestamp_seconds(id * id) AS time",
        "md5(string(id)) AS city",
    )
    pdf = (
        cluster_rows(df, columns)
        .withColumn("file", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    by_file = pdf.groupby("file")
    assert len(by_file) == 16
    assert by_file.size().max() < 2 * by_file.size().mean()
    for name in columns:
        coverage = [
            pdf[name].between(low, high).mean()
            for low, high in zip(by_file[name].min(), by_file[name].max())
        ]
        assert np.mean(coverage) < 0.7


def test_file_ranges_match_parquet_contents(spark, awkward_data, output):
    ranges_df = layout.clustered_file_ranges(spark, awkward_data, output=output)
    expected = []
    for path in list_data_files(output):
        customer_ids, dates = (
            pq.read_table(path, columns=["customer_id", "order_date"])
            .to_pydict()
            .values()
        )
        bounds = (min(customer_ids), max(customer_ids), min(dates), max(dates))
        expected.append((path.name, path.stat().st_size, len(dates), *bounds))
    assert collect_sorted_rows(ranges_df) == sorted(expected)


def test_point_lookup_filter_is_pushed_down(spark, awkward_data):
    result_df = layout.point_lookup_layout(spark, awkward_data, sales_ids=[150, 777])
    assert "In(sales_id, [150,777])" in get_physical_plan(result_df)


def test_bloom_filter_false_positive_rate_is_bounded_above_expected_cardinality(
    spark, output
):
    write_with_bloom_filter(
        spark.range(0, 1_000, 1, 1), output, "id", expected_values=200
    )

    def count_candidate_files(key):
        probe = f"parquet_bloom_probe('{output}/*.parquet', 'id', {key})"
        return duckdb.sql(
            f"SELECT count(*) FROM {probe} WHERE NOT bloom_filter_excludes"
        ).fetchall()[0][0]

    assert all(map(count_candidate_files, range(0, 1_000, 7)))
    assert np.mean(
        [count_candidate_files(missing_id) for missing_id in range(1_000, 1_200)]
    ) < 0.15 * len(list_data_files(output))


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_column_statistics_are_exact_or_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    statistics = collect_sorted_rows(layout.column_statistics(spark, data_dir))
    assert len(statistics) == 5
    for table, column, *exact_stats, approx_distinct in statistics:
        min_max_sql = (
            "NULL, NULL"
            if column == "email"
            else f"min({column})::TEXT, max({column})::TEXT"
        )
        query = f"SELECT count(*), count(*) - count({column}), {min_max_sql}, count(DISTINCT {column}) FROM {table}"
        ((*expected, exact_distinct),) = collect_sorted_rows(run_sql(query, data_dir))
        assert exact_stats == expected
        assert abs(approx_distinct - exact_distinct) <= 0.2 * exact_distinct + 1


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_summary_statistics_match_numpy(request, spark, data):
    data_dir = request.getfixturevalue(data)
    summaries = collect_sorted_rows(quality.summary_statistics(spark, data_dir))
    assert [summary[0] for summary in summaries] == [
        "quantity",
        "sales_amount",
        "unit_price",
    ]
    for column, count, *stats in summaries:
        table = "sales_feed" if column == "sales_amount" else "order_items"
        values = np.array(
            collect_sorted_rows(
                read_table(spark, data_dir, table).select(column).dropna()
            ),
            float,
        ).ravel()
        assert count == len(values)
        if not count:
            assert set(stats) == {None}
            continue
        mean, stddev, min_value, *quartiles, max_value = stats
        assert [mean, stddev] == pytest.approx([values.mean(), values.std(ddof=1)])
        assert [min_value, max_value] == [values.min(), values.max()]
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            ranks = np.flatnonzero(values == quartile) + 1
            assert np.abs(ranks - probability * count).min() <= count / 1000 + 1


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_sample_is_deterministic_and_unbiased_by_status_and_year(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sample_df = quality.order_sample(spark, data_dir)
    orders_df = read_table(spark, data_dir, "retail_orders").select(*sample_df.columns)
    assert_same_rows(quality.order_sample(spark, data_dir), sample_df)
    assert sample_df.exceptAll(orders_df).isEmpty()
    for group_key in (lit("all"), col("order_status"), year("order_date")):
        sample_counts = dict(collect_sorted_rows(sample_df.groupBy(group_key).count()))
        for value, count in collect_sorted_rows(orders_df.groupBy(group_key).count()):
            assert abs(sample_counts.get(value, 0) - count / 2) <= 2.5 * math.sqrt(
                count
            )


def test_summary_preserves_scan_parallelism_and_limits_sketch_count(spark, monkeypatch):
    materialize = profiling.materialize
    captured_dfs = []
    monkeypatch.setattr(
        profiling, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    monkeypatch.setattr(profiling, "BUNDLES", 4)
    summary = profiling.summarize_numeric_columns(
        spark.range(1, 1002, numPartitions=50), ["id"]
    ).first()
    assert (summary.value_count, summary.mean_value, summary.p50) == (
        1001,
        501,
        pytest.approx(501, abs=1),
    )
    (sketches_df,) = captured_dfs
    assert sketches_df.count() == 4
    assert "Coalesce" not in get_physical_plan(
        sketches_df
    ) and "SinglePartition" not in get_physical_plan(sketches_df)


def test_summary_statistics_handle_multiple_single_and_no_values(spark, data_folder):
    sales = [{"sales_amount": amount} for amount in (5, None, 1, 3)]
    summary_df = quality.summary_statistics(
        spark, data_folder(sales_feed=sales, order_items=[{"quantity": 7}])
    )
    assert collect_sorted_rows(summary_df) == [
        ("quantity", 1, 7, None, 7, 7, 7, 7, 7),
        ("sales_amount", 3, 3, 2, 1, 1, 3, 5, 5),
        ("unit_price", 0, *[None] * 7),
    ]
