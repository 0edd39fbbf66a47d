"""Propose rules and due dates for texts that the grammar cannot parse."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.functions import dates, phrases, text
from duewise.functions.patterns import LABEL_MONTHS, UNKNOWN, look_up
from duewise.models.learning import TokenClassifier
from duewise.models.spelling import with_concepts
from duewise.operators import business_days
from duewise.operators.calendars import BusinessCalendar
from duewise.operators.completions import get_completion_gaps
from duewise.operators.resolve import resolve_rules, resolve_schedules
from duewise.operators.rows import (
    FOLDED_TEXT_COLUMN,
    with_computed_columns,
    with_folded_text,
)
from duewise.operators.rules import (
    END_COLUMNS,
    MONTH_KINDS,
    parse_bounded_int,
    parse_kind_from_text,
)
from duewise.operators.skew import salted_join
from duewise.workspace import stage, stage_counted

IRREGULAR = "irregular"
NTH_WEEKDAY = "nth_weekday"
NTH_BUSINESS = "nth_business"

# Maps normalised frequency labels to training targets for texts with no parsed kind.
_LABEL_KINDS = {
    "daily": "daily",
    "weekly": "weekly",
    "every other week": "weekly",
    "one-time": "one_time",
    "irregular": IRREGULAR,
    **{label.lower(): "monthly_day" for label in LABEL_MONTHS},
}
_CLASSES = ("one_time", "daily", "business_daily", "weekly", *MONTH_KINDS, IRREGULAR)

# Require higher confidence when the glossary finds no time unit to support the prediction.
_MIN_CONFIDENCE = 0.5
_MIN_CONFIDENCE_UNAIDED = 0.85

# Completions match a rule if their median gap is within this factor of its interval.
_GAP_TOLERANCE_FACTOR = 1.6
_MIN_SIGN_OFF_DAYS = 3
_DAYS_PER_MONTH = 30.4


def propose_rules(
    schedules: DataFrame, completions: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Propose a rule and first due date for each text with no known phrase or with invalid parameters.

    The kind is predicted by a classifier trained on all schedules. Its only features are the
    concepts of the spell-corrected text, so a wording gets the kind it is most often parsed or
    labelled as, even when an individual schedule's label is missing or wrong. Besides the parser's
    kinds, the result may be nth_weekday or nth_business, with an `ordinal` (-1 for the last).

    Parameters are taken from the text where available. `basis` indicates whether the weekday or
    day was instead inferred from the schedule's completions or start date, and `fits_sign_offs`
    whether the observed completion frequency matches the rule. Irregular texts and low-confidence
    predictions get the status needs_review and no date.
    """
    parsed = with_folded_text(resolve_schedules(schedules, calendar))
    is_unparsed = parse_kind_from_text(F.col(FOLDED_TEXT_COLUMN)).isNull() | (
        F.col("status") == "bad_parameter"
    )
    label = F.lower(F.trim("frequency"))
    schedule_clauses, n_rows = stage_counted(
        parsed.filter(~text.is_blank(F.col("recurrence_text"))).select(
            "schedule_id",
            *calendar.keys,
            F.when(is_unparsed, F.col("recurrence_text")).alias("recurrence_text"),
            phrases.extract_rule_clause(F.col("recurrence_text")).alias("clause"),
            F.coalesce(
                F.nullif("kind", F.lit(UNKNOWN)), look_up(label, _LABEL_KINDS)
            ).alias("answer"),
            label.alias("label"),
            F.col("status").alias("parsed_status"),
            "effective_date",
            *END_COLUMNS,
        )
    )
    unparsed = schedule_clauses.filter(F.isnotnull("recurrence_text"))
    predictions = salted_join(
        unparsed,
        _interpret_clauses(schedule_clauses),
        ["clause"],
        spread_by="schedule_id",
        n_rows=n_rows,
    )
    with_stats = predictions.join(
        _summarise_sign_off_patterns(completions), "schedule_id", "left"
    )
    with_kinds = with_computed_columns(
        with_stats,
        kind=_refine_kind(),
        start=F.coalesce("effective_date", "first_worked"),
    )
    rules = with_computed_columns(with_kinds, **_resolve_parameters())
    return _with_first_dates(rules, calendar).select(
        "schedule_id",
        "recurrence_text",
        "parsed_status",
        "kind",
        "every_n",
        "weekday",
        "day_of_month",
        "ordinal",
        "effective_date",
        "until_date",
        "max_occurrences",
        "confidence",
        "basis",
        _matches_sign_off_interval().alias("fits_sign_offs"),
        "status",
        "derived_date",
    )


def _interpret_clauses(schedule_clauses: DataFrame) -> DataFrame:
    """Return the predicted kind and explicit parameters of each distinct clause."""
    clause_counts = with_concepts(
        schedule_clauses.groupBy("clause", "answer").agg(F.count("*").alias("n_rows"))
    )
    clause_counts = stage(
        clause_counts.withColumn(
            "tokens", phrases.generalize_concepts(F.col("concepts"))
        )
    )
    train_df = (
        clause_counts.dropna(subset="answer")
        .groupBy("tokens", "answer")
        .agg(F.sum("n_rows").alias("weight"))
    )
    clauses = clause_counts.select("clause", "concepts", "tokens").distinct()
    predictions = TokenClassifier(train_df, _CLASSES).predict(clauses, "learned_kind")
    return stage(
        predictions.withColumns(_extract_explicit_parameters()).drop(
            "concepts", "tokens"
        )
    )


def _extract_explicit_parameters() -> dict[str, Column]:
    """Extract the parameters stated in `concepts`, anchoring quarter-end and year-end rules to December."""
    concepts = F.col("concepts")

    def extract_keyword(keywords: Iterable[str]) -> Column:
        return text.extract_clause_value(concepts, rf"\b({'|'.join(keywords)})\b")

    named_month = text.month_number(F.substring(extract_keyword(text.MONTHS), 1, 3))
    return {
        "stated_period": F.coalesce(
            text.extract_clause_value(concepts, r"\bevery (-?\d+)"),
            F.when(concepts.rlike(r"\bevery (?:week|month|[a-z]*day)\b"), "1"),
            F.when(named_month.isNotNull(), "12"),
        ),
        "stated_day": text.extract_clause_value(concepts, r"(?<!every )(?<!\S)(-?\d+)"),
        "stated_weekday": text.weekday_iso(extract_keyword(text.WEEKDAYS)),
        "stated_ordinal": look_up(extract_keyword(phrases.ORDINALS), phrases.ORDINALS),
        "stated_month": F.coalesce(
            named_month, F.when(concepts.rlike(r"\d month last\b"), 12)
        ),
        "states_business": concepts.contains("business"),
        "states_a_time": phrases.has_time_concept(F.col("tokens")),
    }


def _summarise_sign_off_patterns(completions: DataFrame) -> DataFrame:
    """Aggregate completion timing statistics for each schedule with enough completion days."""
    per_schedule = get_completion_gaps(completions).groupBy("schedule_id")
    completion_stats = per_schedule.agg(
        F.count("*").alias("n_days"),
        F.min("day").alias("first_worked"),
        F.median("gap").alias("usual_gap"),
        F.mode(F.weekday("day") + 1, deterministic=True).alias("usual_weekday"),
        F.mode(F.dayofmonth("day"), deterministic=True).alias("usual_day"),
    )
    return completion_stats.filter(F.col("n_days") >= _MIN_SIGN_OFF_DAYS)


def _matches_sign_off_interval() -> Column:
    """Check whether the median completion gap is close to the rule's interval; null with too few completions."""
    kind = F.col("learned_kind")
    days_per_unit = (
        F.when(kind.endswith("daily"), 1)
        .when(kind == "weekly", 7)
        .otherwise(_DAYS_PER_MONTH)
    )
    ratio = F.try_divide("usual_gap", F.col("every_n") * days_per_unit)
    return F.when(
        ratio.isNotNull(),
        (kind != "one_time")
        & ratio.between(1 / _GAP_TOLERANCE_FACTOR, _GAP_TOLERANCE_FACTOR),
    )


def _refine_kind() -> Column:
    """Apply the confidence threshold and refine the kind where the text is more specific than the training classes."""
    predicted_kind = F.col("learned_kind")
    ordinal = F.col("stated_ordinal")
    is_month_based = predicted_kind.isin(*MONTH_KINDS)
    use_lower_threshold = F.col("states_a_time") | (predicted_kind == IRREGULAR)
    min_confidence = F.when(use_lower_threshold, _MIN_CONFIDENCE).otherwise(
        _MIN_CONFIDENCE_UNAIDED
    )
    return (
        F.when(F.col("confidence") < min_confidence, UNKNOWN)
        .when((predicted_kind == "daily") & F.col("states_business"), "business_daily")
        .when(
            is_month_based & ordinal.isNotNull() & F.isnotnull("stated_weekday"),
            NTH_WEEKDAY,
        )
        .when(is_month_based & (ordinal > 1) & F.col("states_business"), NTH_BUSINESS)
        .otherwise(predicted_kind)
    )


def _resolve_parameters() -> dict[str, Column]:
    """Resolve each parameter by source precedence: text, label, completion history, then start date."""
    kind, start, label, ordinal = (
        F.col(name) for name in ("kind", "start", "label", "stated_ordinal")
    )
    is_weekly = kind == "weekly"
    is_monthly = kind == "monthly_day"
    is_month_based = F.col("learned_kind").isin(*MONTH_KINDS)

    label_months = look_up(label, {name.lower(): n for name, n in LABEL_MONTHS.items()})
    label_interval = F.when(is_month_based, label_months).when(
        is_weekly & (label == "every other week"), 2
    )
    observed_interval = F.col("usual_gap") / F.when(is_weekly, 7).when(
        is_month_based, _DAYS_PER_MONTH
    )
    interval = F.when(
        F.isnotnull("stated_period"), parse_bounded_int(F.col("stated_period"))
    ).otherwise(
        F.coalesce(
            label_interval, F.greatest(F.round(observed_interval).cast("int"), F.lit(1))
        )
    )

    weekday = F.coalesce("stated_weekday", "usual_weekday", F.weekday(start) + 1)
    explicit_day = F.coalesce("stated_day", look_up(ordinal, {1: "1", -1: "31"}))
    day = F.when(explicit_day.isNotNull(), parse_bounded_int(explicit_day)).otherwise(
        F.coalesce("usual_day", F.dayofmonth(start))
    )
    is_explicit = (~is_weekly | F.isnotnull("stated_weekday")) & (
        ~is_monthly | explicit_day.isNotNull()
    )
    return {
        "every_n": F.when(~kind.isin(UNKNOWN, IRREGULAR), interval),
        "weekday": F.when(is_weekly | (kind == NTH_WEEKDAY), weekday),
        "day_of_month": F.when(is_monthly, day),
        "ordinal": F.when(kind.isin(NTH_WEEKDAY, NTH_BUSINESS), ordinal),
        "basis": F.when(is_explicit, "text")
        .when(F.isnotnull("n_days"), "sign_offs")
        .otherwise("start_date"),
    }


def _with_first_dates(rules: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Resolve each rule's first due date. A rule that names a month starts in the next month aligned with it."""
    kind = F.col("kind")
    start = F.col("start")
    every_n = F.col("every_n")
    month_offset = F.when(
        every_n > 0, F.pmod(F.col("stated_month") - F.month(start), every_n)
    )
    aligned_start = F.greatest(
        start, F.add_months(F.trunc(start, "month"), month_offset)
    )
    rules = with_computed_columns(rules, effective_date=aligned_start)

    month = dates.month_no(F.col("effective_date"))
    rules = _with_nth_day(
        _with_nth_day(rules, calendar, month, "this"), calendar, month + every_n, "next"
    )
    nth_day = F.when(F.col("this") >= F.col("effective_date"), F.col("this")).otherwise(
        F.col("next")
    )

    # Validate nth_weekday and nth_business rules as one-time rules on the date computed above.
    is_nth = F.isnotnull("ordinal")
    resolver_overrides = {
        "proposed": F.struct("kind", "effective_date"),
        "kind": F.when(is_nth, "one_time")
        .when(kind == IRREGULAR, UNKNOWN)
        .otherwise(kind),
        "effective_date": F.when(is_nth, nth_day).otherwise(F.col("effective_date")),
    }
    resolved = resolve_rules(stage(rules.withColumns(resolver_overrides)), calendar)
    status = (
        F.when(F.col("status") == "unknown_pattern", "needs_review")
        .when(
            F.isnull("effective_date") & F.isnotnull("proposed.effective_date"),
            "outside_calendar",
        )
        .otherwise(F.col("status"))
    )
    return resolved.withColumns(
        {
            "status": status,
            "kind": F.col("proposed.kind"),
            "effective_date": F.col("proposed.effective_date"),
        }
    )


def _with_nth_day(
    rules: DataFrame, calendar: BusinessCalendar, month: Column, output_col: str
) -> DataFrame:
    """Add the `ordinal`-th `weekday` of a month, or its `ordinal`-th business day if `weekday` is null."""
    ordinal = F.col("ordinal")
    month_start = F.col("_first")
    df = rules.withColumn("_first", dates.day_in_month(month, F.lit(1)))
    df = business_days.shift(
        df, calendar, F.date_sub(month_start, 1), _open_day=ordinal
    )
    week_start = F.when(
        ordinal > 0, F.date_add(month_start, 7 * (ordinal - 1))
    ).otherwise(F.date_sub(F.last_day(month_start), 6))
    nth_day = F.when(
        F.isnotnull("weekday"), dates.weekday_on_or_after(week_start, F.col("weekday"))
    ).when(F.col("_open_day") <= F.last_day(month_start), F.col("_open_day"))
    return with_computed_columns(df, **{output_col: nth_day}).drop(
        "_first", "_open_day"
    )
