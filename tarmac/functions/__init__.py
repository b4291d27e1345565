"""Column expressions shared by the cleaning, reporting and model jobs.

All are built from Spark SQL built-ins, so they compile into whole-stage
generated code and never leave the JVM.
"""

from tarmac.functions.expressions import (arrival_status, build_date, calendar_day, clock_minutes,
                                          delay_cause, fill_sentinels, is_delayed,
                                          normalize_code, percentage, sentinel_free, timed)

__all__ = ["arrival_status", "build_date", "calendar_day", "clock_minutes", "delay_cause",
           "fill_sentinels", "is_delayed", "normalize_code", "percentage", "sentinel_free", "timed"]
