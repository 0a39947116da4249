"""Regular calendars as closed-form step <-> timestamp mappings.

A calendar is fixed by its first and last timestamp, so a step number and its timestamp
convert into each other with date arithmetic inside Spark expressions.  Aligning prices,
densifying series and attaching dates therefore need no join against a calendar table,
and the calendar table itself (``frame``) is generated from ``spark.range``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.functions.timestamps import at_time_of_day, micros_of_day

_DAY_US = 86_400_000_000


def _tod_us(ts: dt.datetime) -> int:
    return ((ts.hour * 60 + ts.minute) * 60 + ts.second) * 1_000_000 + ts.microsecond


def _month_index(d: dt.date) -> int:
    return d.year * 12 + d.month - 1


def _last_day(d: dt.date) -> dt.date:
    nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


@dataclass(frozen=True)
class BusinessDayCalendar:
    """Monday-to-Friday calendar with no holidays, at the start's time of day.

    A weekend start moves to the following Monday.  Step 0 is the first date.
    """

    monday: dt.date  # Monday of the week holding step 0
    first_weekday: int  # weekday of step 0, 0 = Monday
    tod_us: int  # time of day of every step, microseconds
    n_steps: int
    freq: str = "B"

    @staticmethod
    def between(start: dt.datetime, end: dt.datetime) -> "BusinessDayCalendar":
        tod = _tod_us(start)
        d0 = start.date()
        if d0.weekday() >= 5:
            d0 += dt.timedelta(days=7 - d0.weekday())
        monday = d0 - dt.timedelta(days=d0.weekday())
        de = end.date()
        if _tod_us(end) < tod:
            de -= dt.timedelta(days=1)
        if de.weekday() >= 5:
            de -= dt.timedelta(days=de.weekday() - 4)
        last = 5 * ((de - monday).days // 7) + de.weekday() - d0.weekday()
        return BusinessDayCalendar(monday, d0.weekday(), tod, max(last + 1, 0))

    def _index(self, day: Column) -> Column:
        weeks = F.floor(F.date_diff(day, F.lit(self.monday)) / 7)
        return (weeks * 5 + F.weekday(day) - self.first_weekday).cast("int")

    def date_of(self, step: Column) -> Column:
        k = step + self.first_weekday
        day = F.date_add(F.lit(self.monday), (F.floor(k / 5) * 7 + F.pmod(k, 5)).cast("int"))
        return at_time_of_day(day, self.tod_us)

    def exact_step(self, ts: Column) -> Column:
        """Step whose timestamp equals ``ts``; NULL when ``ts`` is off the calendar."""
        day = F.to_date(ts)
        step = self._index(day)
        on = (F.weekday(day) < 5) & (micros_of_day(ts) == self.tod_us) & step.between(0, self.n_steps - 1)
        return F.when(on, step)

    def asof_step(self, ts: Column) -> Column:
        """First step at or after ``ts``; NULL after the last step."""
        day = F.to_date(ts)
        cand = F.when(micros_of_day(ts) <= self.tod_us, day).otherwise(F.date_add(day, 1))
        cand = F.when(F.weekday(cand) >= 5, F.date_add(cand, (7 - F.weekday(cand)).cast("int"))).otherwise(cand)
        step = F.greatest(self._index(cand), F.lit(0))
        return F.when(step < self.n_steps, step)

    def frame(self, spark: SparkSession) -> DataFrame:
        steps = spark.range(self.n_steps).select(F.col("id").cast("int").alias("step"))
        return steps.select("step", self.date_of(F.col("step")).alias("date"))


@dataclass(frozen=True)
class MonthEndCalendar:
    """Every last day of a month, weekends included, at the start's time of day."""

    first_month: int  # year * 12 + month - 1 of step 0
    tod_us: int
    n_steps: int
    freq: str = "ME"

    @staticmethod
    def between(start: dt.datetime, end: dt.datetime) -> "MonthEndCalendar":
        tod = _tod_us(start)
        first = _month_index(start.date())
        de = end.date()
        last = _month_index(de)
        if not (de == _last_day(de) and _tod_us(end) >= tod):
            last -= 1
        return MonthEndCalendar(first, tod, max(last - first + 1, 0))

    @staticmethod
    def _index(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    def date_of(self, step: Column) -> Column:
        y0, m0 = divmod(self.first_month, 12)
        first = F.make_date(F.lit(y0), F.lit(m0 + 1), F.lit(1))
        return at_time_of_day(F.last_day(F.add_months(first, step.cast("int"))), self.tod_us)

    def exact_step(self, ts: Column) -> Column:
        day = F.to_date(ts)
        step = (self._index(day) - self.first_month).cast("int")
        on = (day == F.last_day(day)) & (micros_of_day(ts) == self.tod_us) & step.between(0, self.n_steps - 1)
        return F.when(on, step)

    def asof_step(self, ts: Column) -> Column:
        day = F.to_date(ts)
        same = (day < F.last_day(day)) | (micros_of_day(ts) <= self.tod_us)
        month = self._index(day) + F.when(same, 0).otherwise(1)
        step = F.greatest((month - self.first_month).cast("int"), F.lit(0))
        return F.when(step < self.n_steps, step)

    def frame(self, spark: SparkSession) -> DataFrame:
        steps = spark.range(self.n_steps).select(F.col("id").cast("int").alias("step"))
        return steps.select("step", self.date_of(F.col("step")).alias("date"))


@dataclass(frozen=True)
class EvenCalendar:
    """Dates a fixed time apart, weekends included."""

    start: dt.datetime  # step 0
    spacing_us: int
    n_steps: int
    freq: str

    @staticmethod
    def every(freq: str, hours: int, weekday: int | None = None):
        """A maker of calendars of ``hours`` between dates; with ``weekday`` (0 = Monday) they start
        on the first such day."""
        def between(start: dt.datetime, end: dt.datetime) -> "EvenCalendar":
            if weekday is not None:
                start = start + dt.timedelta(days=(weekday - start.weekday()) % 7)
            spacing = dt.timedelta(hours=hours)
            return EvenCalendar(start, hours * _DAY_US // 24, max((end - start) // spacing + 1, 0), freq)
        return between

    def _since_start(self, ts: Column) -> Column:
        days = F.date_diff(F.to_date(ts), F.lit(self.start.date())).cast("bigint")
        return days * _DAY_US + micros_of_day(ts) - _tod_us(self.start)

    def date_of(self, step: Column) -> Column:
        seconds = (step.cast("bigint") * self.spacing_us / 1_000_000).cast("decimal(18,6)")
        return F.lit(self.start.isoformat()).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)

    def exact_step(self, ts: Column) -> Column:
        since = self._since_start(ts)
        step = F.floor(since / self.spacing_us)
        return F.when((since % self.spacing_us == 0) & step.between(0, self.n_steps - 1), step.cast("int"))

    def asof_step(self, ts: Column) -> Column:
        step = F.greatest(F.ceil(self._since_start(ts) / self.spacing_us), F.lit(0))
        return F.when(step < self.n_steps, step.cast("int"))

    def frame(self, spark: SparkSession) -> DataFrame:
        steps = spark.range(self.n_steps).select(F.col("id").cast("int").alias("step"))
        return steps.select("step", self.date_of(F.col("step")).alias("date"))


CALENDARS = {"B": BusinessDayCalendar.between, "ME": MonthEndCalendar.between, "h": EvenCalendar.every("h", 1),
             "D": EvenCalendar.every("D", 24), "W": EvenCalendar.every("W", 7 * 24, weekday=6)}


def make_calendar(start: dt.datetime, end: dt.datetime, freq: str = "B"):
    """Calendar of frequency ``freq`` between bounds: 'B' business days, 'ME' month ends, 'h' hours,
    'D' days or 'W' Sundays."""
    if freq not in CALENDARS:
        raise ValueError(f"unsupported calendar frequency {freq!r}; use one of {sorted(CALENDARS)}")
    if start is None or end is None:
        raise ValueError("cannot build a calendar from empty price feeds")
    return CALENDARS[freq](start, end)
