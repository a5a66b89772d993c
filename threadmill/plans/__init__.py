"""Job entry points, or plans: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` holds a snapshot's tables or, for jobs on raw exports, the line archive. Jobs that only
inspect or compare exports also accept a data lake root. A plan only wires these inputs to the
library. Every plan that writes takes a ``store`` output path, which defaults to a new directory
under ``spark.checkpoint.dir``. Dates are keyword arguments, with the defaults below.
"""

from datetime import date

RUN_DATE = date(2023, 1, 19)
PREVIOUS_RUN_DATE = date(2023, 1, 10)
DOCUMENTS_RUN_DATE = date(2023, 2, 6)

# The year covered by period reports. Models are trained on data from before it.
PERIOD_START = date(2022, 1, 1)
PERIOD_END = date(2022, 12, 31)
