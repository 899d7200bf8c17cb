"""Jobs: functions of ``(spark, data_dir)`` that read the Parquet tables of a folder
and return a DataFrame, composing the operators of :mod:`cinelens.operators`."""

import inspect
from collections.abc import Callable
