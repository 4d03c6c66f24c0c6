"""Readers and writers: formats, errors, round trips, save modes, partitions, buckets, incremental loads."""

import contextlib
import datetime as dt
import io
import uuid

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import bag
from tillroll.plans import storage
from tillroll.sinks.writers import write_table
from tillroll.sources.readers import FormatUnavailableError, read_table
from tillroll.sources.sales import load_sales_tables
from tillroll.sources.schemas import CUSTOMERS, MissingColumnsError, require_columns
from tillroll.workspace import fresh_name, fresh_path


@pytest.fixture
def folder(spark):
    return fresh_path(spark, "tests", uuid.uuid4().hex[:6])


# made-up customer rows with awkward text: spaces, quotes, commas, accents, empty and null
AWKWARD = [
    (1, "  Ana María  ", dt.date(2020, 1, 2), "North "),
    (2, 'Bo "the boss", Jr.', None, None),
    (3, "", dt.date(2021, 5, 6), "north"),
    (4, None, dt.date(2019, 7, 8), "Øresund"),
    (4, None, dt.date(2019, 7, 8), "Øresund"),
]


@pytest.fixture
def awkward(spark):
    return spark.createDataFrame(AWKWARD, CUSTOMERS)


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError, match="xlsx"):
        read_table(spark, "/anywhere", "xlsx")


def test_empty_path_is_rejected(spark):
    with pytest.raises(ValueError, match="empty"):
        read_table(spark, "", "parquet")


def test_missing_path_is_not_found(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder + "/nothing-here", "Parquet")


def test_delta_without_connector_names_the_format(spark, folder, awkward):
    write_table(awkward, folder, format="parquet")
    try:
        df = read_table(spark, folder, "DELTA")
    except FormatUnavailableError as exc:
        assert "delta" in str(exc)
    else:
        assert df.count() >= 0


def test_format_name_any_case_and_small_mark(spark, folder, awkward):
    write_table(awkward, folder, format="parquet")
    plain = read_table(spark, folder, "parquet")
    marked = read_table(spark, folder, "PaRqUeT", small=True)
    assert bag(plain.collect()) == bag(marked.collect()) == bag(AWKWARD)


def test_csv_round_trip_keeps_text(spark, folder, awkward):
    back = storage.csv_round_trip(awkward.repartition(3), folder)
    assert dict(back.dtypes) == {c: "string" for c in CUSTOMERS.fieldNames()}
    expected = [(str(i), n, d.isoformat() if d else None, loc) for i, n, d, loc in AWKWARD]
    assert bag(back.collect()) == bag(expected)


def test_csv_keeps_timestamps_to_the_microsecond(spark, folder):
    ts = dt.datetime(2024, 3, 1, 10, 11, 12, 345678)
    df = spark.createDataFrame([(1, ts)], "id long, at timestamp")
    back = storage.csv_round_trip(df, folder)
    assert back.select(back.at.cast("timestamp")).first()[0] == ts


def test_csv_binds_columns_by_name(spark, folder, awkward):
    reordered = awkward.select("location", "customer_name", "join_date", "customer_id")
    write_table(reordered.repartition(2), folder + "/customers")
    tx = spark.createDataFrame([(10, 1, "phone", dt.date(2024, 1, 1))], "transaction_id long, customer_id long, product_name string, transaction_date date")
    pr = spark.createDataFrame([(1, "phone", "Phone", "700")], "product_id long, product_name string, category string, price string")
    write_table(tx, folder + "/transactions")
    write_table(pr, folder + "/products")
    tables = load_sales_tables(spark, {n: f"{folder}/{n}" for n in ("transactions", "customers", "products")})
    assert bag(tables.customers.select(*CUSTOMERS.fieldNames()).collect()) == bag(AWKWARD)
    assert tables.products.first().price is not None and str(tables.products.first().price) == "700.00"


def test_missing_columns_are_listed_together(spark):
    df = spark.createDataFrame([(1,)], "customer_id long")
    with pytest.raises(MissingColumnsError, match="customer_name, location"):
        require_columns(df, ["customer_id", "customer_name", "location"], "customers")
    assert require_columns(df, ["customer_id"]) is df


def test_save_modes(spark, folder, awkward):
    got = {r.mode: (r.rows_after, r.failed) for r in storage.save_modes(awkward, folder).collect()}
    n = len(AWKWARD)
    assert got == {"overwrite": (n, False), "append": (2 * n, False), "ignore": (n, False), "error": (n, True)}


def test_default_mode_is_overwrite(spark, folder, awkward):
    write_table(awkward, folder, format="parquet")
    write_table(awkward, folder, format="parquet")
    assert spark.read.parquet(folder).count() == len(AWKWARD)


def test_partitioned_round_trip_keeps_every_location(spark, folder, awkward):
    got = storage.partition_round_trip(awkward, folder)
    assert bag(got.collect()) == bag([("North ", 1), (None, 1), ("north", 1), ("Øresund", 2)])


def test_empty_and_marked_locations_are_partitions_of_their_own(spark, folder):
    # made-up locations that folder names could confuse with each other or with null
    places = ["", None, "\\", "\\x", "__HIVE_DEFAULT_PARTITION__", "a/b=c", "7", "07"]
    rows = [(n, f"name {n}", None, place) for n, place in enumerate(places)]
    storage.write_by_location(spark.createDataFrame(rows, CUSTOMERS), folder)
    back = storage.read_by_location(spark, folder, CUSTOMERS)
    assert bag(back.collect()) == bag(rows)
    assert back.where("location = ''").select("customer_id").collect() == [(0,)]


def test_partial_bucket_spec_is_an_error(spark, folder, awkward):
    with pytest.raises(ValueError, match="both"):
        write_table(awkward, folder, format="parquet", bucket_by=["customer_id"], table="t_partial")
    with pytest.raises(ValueError, match="both"):
        write_table(awkward, folder, format="parquet", num_buckets=4, table="t_partial")


def test_bucketed_join_moves_no_rows(spark, folder, sf_small):
    from tillroll.sources.sales import read_stored_tables
    stored = read_stored_tables(spark, sf_small)
    tx_table, cu_table = fresh_name("tx"), fresh_name("cu")
    storage.store_bucketed(stored.transactions, tx_table, folder + "/tx", buckets=16)
    storage.store_bucketed(stored.customers, cu_table, folder + "/cu", buckets=16)
    joined = storage.bucketed_customer_join(spark, tx_table, cu_table)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        joined.explain(mode="formatted")
    plan = out.getvalue()
    assert "Exchange" not in plan, plan
    assert joined.count() > 0


def _files_by_bucket(df):
    """How many files hold each bucket's rows; a bucket's number ends the file's name."""
    names = [path.rsplit("/", 1)[-1] for path in df.inputFiles()]
    buckets = [name.split("_")[-1].split(".")[0] for name in names]
    return {bucket: buckets.count(bucket) for bucket in buckets}


def test_a_heavy_customer_is_written_by_several_tasks(spark, folder):
    rows = spark.range(0, 400_000, 1, 16).selectExpr("if(id % 2 = 0, 7, id) AS customer_id", "uuid() AS note")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "512k")
    try:
        back = storage.store_bucketed(rows, fresh_name("heavy"), folder, buckets=8)
    finally:
        spark.conf.set(key, before)
    files = _files_by_bucket(back)
    assert len(files) == 8 and max(files.values()) > 4 * min(files.values())
    assert back.where("customer_id = 7").count() == 200_001 and back.count() == 400_000


def test_bucketed_and_partitioned_write(spark, folder, awkward):
    table = fresh_name("cu_parts")
    back = storage.store_bucketed(awkward, table, folder, buckets=4, partition_by=["location"])
    assert bag(back.select(*CUSTOMERS.fieldNames()).collect()) == bag(AWKWARD)


def test_monthly_store_replaces_only_rewritten_months(spark, folder):
    rows = [
        (1, 1, "a", dt.date(2024, 1, 5), dt.datetime(2024, 1, 5)),
        (2, 1, "b", dt.date(2024, 2, 5), dt.datetime(2024, 2, 5)),
        (2, 1, "b", dt.date(2024, 2, 5), dt.datetime(2024, 2, 9)),
        (3, 2, "c", None, dt.datetime(2024, 3, 1)),
    ]
    schema = "transaction_id long, customer_id long, product_name string, transaction_date date, received_at timestamp"
    tx = spark.createDataFrame(rows, schema)
    storage.write_monthly(tx, folder)
    changed = spark.createDataFrame([(4, 3, "d", dt.date(2024, 1, 20), dt.datetime(2024, 1, 20))], schema)
    storage.write_monthly(changed, folder, months=[(2024, 1)])
    back = storage.read_partitioned(spark, folder, storage.MONTHLY_SCHEMA)
    assert sorted(r.transaction_id for r in back.collect()) == [2, 3, 4]
    storage.write_monthly(changed, folder, months=[(2024, 1), (2024, 2)])
    back = storage.read_partitioned(spark, folder, storage.MONTHLY_SCHEMA)
    assert sorted(r.transaction_id for r in back.collect()) == [3, 4]


def test_daily_loads_resume_without_duplicates(spark, folder):
    rows = [
        (i, i % 3, "p", dt.date(2024, 1, 1 + i % 5), dt.datetime(2024, 1, 1 + i % 5, 10, 0) + dt.timedelta(days=i % 2))
        for i in range(40)
    ]
    rows.append(rows[0])
    schema = "transaction_id long, customer_id long, product_name string, transaction_date date, received_at timestamp"
    tx = spark.createDataFrame(rows, schema)
    write_table(storage.with_arrival_day(tx), folder + "/landing", format="parquet", partition_by=["arrival_day"])
    store, progress = folder + "/store", folder + "/progress"
    assert storage.load_arrival_days(spark, folder + "/landing", store, progress, max_days=2) == 2
    assert storage.load_arrival_days(spark, folder + "/landing", store, progress, max_days=1) == 1
    assert storage.load_arrival_days(spark, folder + "/landing", store, progress) == 3
    assert storage.load_arrival_days(spark, folder + "/landing", store, progress) == 0
    assert bag(storage.read_store(spark, store).collect()) == bag(rows)
    late = [(99, 1, "p", dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 23))]
    more = storage.with_arrival_day(spark.createDataFrame(late, schema))
    write_table(more, folder + "/landing", format="parquet", mode="append", partition_by=["arrival_day"])
    assert storage.load_arrival_days(spark, folder + "/landing", store, progress) == 1
    assert bag(storage.read_store(spark, store).collect()) == bag(rows + late)


def test_a_load_stopped_within_a_day_is_resumed(spark, folder, monkeypatch):
    schema = "transaction_id long, customer_id long, product_name string, transaction_date date, received_at timestamp"
    rows = [(n, 1, "p", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1 + n // 3, 9)) for n in range(12)]
    landing, store, progress = (f"{folder}/{name}" for name in ("landing", "store", "progress"))
    landed = storage.with_arrival_day(spark.createDataFrame(rows, schema))
    write_table(landed, landing, format="parquet", partition_by=["arrival_day"])
    calls = []

    def stops(df, path, **options):
        calls.append(path)
        if len(calls) == 4:  # the second day's rows are written, but not yet recorded
            raise KeyboardInterrupt
        write_table(df, path, **options)

    monkeypatch.setattr(storage, "write_table", stops)
    with pytest.raises(KeyboardInterrupt):
        storage.load_arrival_days(spark, landing, store, progress)
    assert calls == [store, progress] * 2 and storage.read_store(spark, store).count() == 6
    monkeypatch.undo()
    assert storage.load_arrival_days(spark, landing, store, progress) == 3
    assert bag(storage.read_store(spark, store).collect()) == bag(rows)


def test_reading_a_missing_column_fails(spark, sf_small):
    from tillroll.plans.table_ops import project_columns
    from tillroll.sources.sales import read_stored_tables

    tx = read_stored_tables(spark, sf_small).transactions
    with pytest.raises(AnalysisException):
        project_columns(tx, ["transaction_id", "no_such_column"])


def test_export_replaces_the_previous_run(spark, folder, sf_small):
    from tillroll.sources.sales import read_stored_tables

    tables = read_stored_tables(spark, sf_small)
    first = storage.export_high_value(tables, folder, threshold=0).count()
    second = storage.export_high_value(tables, folder, threshold=5000)
    assert 0 < second.count() < first
    assert second.where("total_spent <= 5000").count() == 0


def test_null_location_goes_to_the_default_partition(spark, folder, awkward):
    storage.partition_round_trip(awkward, folder)
    listing = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = listing.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = {status.getPath().getName() for status in fs.listStatus(listing)}
    assert "location=__HIVE_DEFAULT_PARTITION__" in names
    assert "location=North " in names and "location=north" in names


def test_missing_columns_across_tables_in_one_error(spark, folder):
    tx = spark.createDataFrame([(1, 2)], "transaction_id long, customer_id long")
    cu = spark.createDataFrame([(2, "Bo")], "customer_id long, customer_name string")
    pr = spark.createDataFrame([("phone", "700")], "product_name string, price string")
    for name, df in (("transactions", tx), ("customers", cu), ("products", pr)):
        write_table(df, f"{folder}/{name}")
    with pytest.raises(MissingColumnsError) as err:
        load_sales_tables(spark, {n: f"{folder}/{n}" for n in ("transactions", "customers", "products")})
    message = str(err.value)
    assert "transactions.product_name" in message and "transactions.transaction_date" in message
    assert "customers.location" in message and "products" not in message.replace("product_name", "")


@pytest.mark.parametrize("report", ["bought_next", "bought_all", "top_products_by_location"])
def test_reports_read_the_sales_tables_once(spark, sf_small, report):
    from tillroll import jobs

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        result = getattr(jobs, report)(spark, sf_small, show_rows=3)
    assert out.getvalue().count("\n|") == 1 + min(3, result.count())
    assert not any("transactions.parquet" in path for path in result.inputFiles())


def test_the_suite_shows_its_reports(spark, sf_small):
    from tillroll import jobs

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        counts = {row.report: row.row_count for row in jobs.report_suite(spark, sf_small).collect()}
    shown = [counts[name] for name in ("bought_next", "bought_all", "top_products_by_location")]
    assert out.getvalue().count("\n|") == sum(1 + min(20, count) for count in shown)


def test_reports_read_csv_folders_and_show_rows(spark, folder, sf_small):
    from tillroll import jobs
    from tillroll.sources.sales import read_stored_tables

    stored = read_stored_tables(spark, sf_small)
    for name in ("transactions", "customers", "products"):
        write_table(getattr(stored, name).repartition(3), f"{folder}/{name}.csv")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        from_csv = jobs.bought_next(spark, folder, fmt="csv", show_rows=20)
    assert "customer_name" in out.getvalue()
    assert bag(from_csv.collect()) == bag(jobs.bought_next(spark, sf_small).collect())


def test_csv_round_trip_keeps_line_breaks(spark, tmp_path):
    from tillroll.plans.storage import csv_round_trip

    rows = [("a", "one\ntwo"), ("b", "plain"), ("c", 'quoted "x",\r\nend')]
    df = spark.createDataFrame(rows, "k string, v string")
    assert {tuple(r) for r in csv_round_trip(df, f"{tmp_path}/csv").collect()} == set(rows)


def test_large_csv_files_are_read_by_many_tasks(spark, folder):
    rows = spark.range(20_000).selectExpr("cast(id AS string) AS k", "concat('say \"', id, '\", then stop') AS v")
    write_table(rows.coalesce(1), folder + "/plain")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        back = read_table(spark, folder + "/plain", "csv")
        assert back.rdd.getNumPartitions() > 5
        assert bag(back.collect()) == bag(rows.collect())
    finally:
        spark.conf.set(key, before)


def test_only_files_with_line_breaks_in_values_are_read_whole(spark, folder):
    plain = spark.range(20_000).selectExpr("cast(id AS string) AS k", "'x, y' AS v")
    broken = spark.createDataFrame([("a", 'one\n"two"\r\nthree'), ("b", None), ("c", "")], "k string, v string")
    write_table(plain.coalesce(1), folder + "/a b%20c")
    write_table(broken.coalesce(1), folder + "/a b%20c", mode="append")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        back = read_table(spark, folder + "/a b%20c", "csv")
        assert 4 < back.where("v = 'x, y'").rdd.getNumPartitions() < 12
        assert bag(back.collect()) == bag(plain.union(broken).collect())
    finally:
        spark.conf.set(key, before)


def test_a_large_table_marked_small_is_not_copied(spark, folder, awkward, monkeypatch):
    from tillroll.sources import readers

    write_table(awkward, folder, format="parquet")
    marked = lambda: "ResolvedHint" in read_table(spark, folder, "parquet", small=True)._jdf.queryExecution().analyzed().toString()
    assert marked()
    monkeypatch.setattr(readers, "SMALL_BYTES", 10)
    assert not marked()
