"""Inputs by catalog name give the same results as inputs from a folder."""

import os

from vigil import MonitorPlan, jobs
from vigil.sources import sinks, tables

from helpers import spark_rows


def test_catalog_tables_and_folder_give_the_same_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sinks.ensure_schema(spark, "vigil_inputs_test")
    for name in (tables.LOG, tables.BASELINE):
        sinks.write_table(tables.read_table(spark, folder, name), f"vigil_inputs_test.{name}")
    by_name = MonitorPlan(*tables.load_inputs(spark, "vigil_inputs_test"), jobs.standard_config()).metrics()
    by_folder = MonitorPlan(*tables.load_inputs(spark, folder), jobs.standard_config()).metrics()
    assert spark_rows(by_name) == spark_rows(by_folder)
