"""Ingestion jobs and reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from coverbook.functions.text import quoted
from coverbook.operators.frames import small_table, union_all
from coverbook.plans.stage import create_scratch_area
from coverbook.sources.inputs import read_landing_files, read_input, read_sheets
