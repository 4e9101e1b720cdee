"""Survey answers: who answered, from where, and what.

Input: ``survey_responses``, one row per submitted questionnaire.
"""

from __future__ import annotations

import csv
import logging
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import FEMALE_PATTERN, MALE_PATTERN, normalize_gender, register_recode_function
from quarry.operators.aggregates import count_by
from quarry.session import shared_path
from quarry.sources.delimited import parse_delimited
from quarry.sources.files import load_table, read_csv

log = logging.getLogger(__name__)

SURVEY = "survey_responses"
AGE_BOUND = 40

# The multiple-choice questions of the questionnaire, in form order.
ANSWER_COLUMNS = (
    "self_employed", "family_history", "treatment", "work_interfere", "no_employees",
    "remote_work", "tech_company", "benefits", "care_options", "wellness_program",
    "seek_help", "anonymity", "leave", "mental_health_consequence",
    "phys_health_consequence", "coworkers", "supervisor", "mental_health_interview",
    "phys_health_interview", "mental_vs_physical", "obs_consequence")

# Columns of a survey file.
SURVEY_FILE_SCHEMA = ("response_id BIGINT, Timestamp TIMESTAMP_NTZ, Age BIGINT, Gender STRING, Country STRING, state STRING, "
                      + ", ".join(f"{c} STRING" for c in ANSWER_COLUMNS) + ", comments STRING")

# Leading columns of a survey line, by position.
SURVEY_LINE_SCHEMA = ("response_id BIGINT, Timestamp STRING, Age BIGINT, Gender STRING, "
                      "Country STRING, state STRING")


def count_under_age(survey: DataFrame, age_bound: int = AGE_BOUND) -> DataFrame:
    """Respondents strictly younger than ``age_bound`` per Country (exact text).
    Null ages are left out; absurd ages below the bound count."""
    return count_by(survey, ["Country"], F.col("Age") < age_bound)


def country_counts_from_csv(spark: SparkSession, path: str, age_bound: int = AGE_BOUND, schema: str | None = None) -> DataFrame:
    """The under-age country count from survey CSV files with a header row.
    Column types are those of ``schema``, or inferred from the content. Quoted
    fields may hold commas, doubled quotes and line breaks."""
    survey = read_csv(spark, path, schema, multiLine="true", escape='"')
    return count_under_age(survey.select("Country", "Age"), age_bound)


def survey_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents under 40 per country."""
    return count_under_age(load_table(spark, data_dir, SURVEY).select("Country", "Age"))


SURVEY_COUNTRY_COUNTS_SQL = """
SELECT Country, count(*) AS count FROM survey_responses WHERE Age < 40 GROUP BY Country
"""


def country_counts_from_lines(lines: DataFrame, age_bound: int = AGE_BOUND) -> DataFrame:
    """The under-age country count from headerless CSV lines (column ``value``)
    whose leading fields are response_id, Timestamp, Age, Gender, Country,
    state. Quoted fields may hold commas, doubled quotes and line breaks."""
    return count_under_age(parse_delimited(lines, SURVEY_LINE_SCHEMA), age_bound)


COUNTRY_COUNTS_QUERY = "SELECT Country, count(*) AS count FROM {view} WHERE age < {bound} GROUP BY Country"


def survey_country_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The under-40 count as SQL text over a named view of the survey."""
    load_table(spark, data_dir, SURVEY).createOrReplaceTempView("survey")
    return spark.sql(COUNTRY_COUNTS_QUERY.format(view="survey", bound=AGE_BOUND))


def survey_gender_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response's free-text Gender recoded to Female, Male or Unknown."""
    survey = load_table(spark, data_dir, SURVEY)
    return survey.select("response_id", normalize_gender(F.col("Gender")).alias("Gender"))


SURVEY_GENDER_SQL_EXPR = (
    f"CASE WHEN regexp_matches(lower(Gender), '{FEMALE_PATTERN}') THEN 'Female' "
    f"WHEN regexp_matches(lower(Gender), '{MALE_PATTERN}') THEN 'Male' ELSE 'Unknown' END")

SURVEY_GENDER_NORMALIZE_SQL = f"SELECT response_id, {SURVEY_GENDER_SQL_EXPR} AS Gender FROM survey_responses"

GENDER_FUNCTION = "normalize_gender"


def survey_gender_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender recoding registered as a named SQL function and called from
    a SQL expression; the column keeps the name Gender."""
    name = register_recode_function(spark, GENDER_FUNCTION)
    listed = [f.name for f in spark.catalog.listFunctions() if f.name == name]
    log.info("function %s registered: %s", name, bool(listed))
    survey = load_table(spark, data_dir, SURVEY)
    return (survey.withColumn("Gender", F.expr(f"{name}(Gender) AS label"))
            .select("response_id", "Gender"))


def survey_gender_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per country and recoded gender."""
    survey = load_table(spark, data_dir, SURVEY)
    return (survey.groupBy("Country", normalize_gender(F.col("Gender")).alias("Gender"))
            .agg(F.count(F.lit(1)).alias("respondents")))


SURVEY_GENDER_BY_COUNTRY_SQL = f"""
SELECT Country, {SURVEY_GENDER_SQL_EXPR} AS Gender, count(*) AS respondents
FROM survey_responses GROUP BY 1, 2
"""


def survey_treatment_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of respondents per country who sought treatment ('Yes' exactly)."""
    survey = load_table(spark, data_dir, SURVEY)
    return (survey.groupBy("Country")
            .agg(F.count(F.lit(1)).alias("respondents"),
                 F.count_if(F.col("treatment") == "Yes").alias("treated"))
            .withColumn("treatment_rate", F.col("treated") / F.col("respondents")))


SURVEY_TREATMENT_RATE_BY_COUNTRY_SQL = """
SELECT Country, count(*) AS respondents, CAST(count_if(treatment = 'Yes') AS BIGINT) AS treated,
       count_if(treatment = 'Yes') / count(*) AS treatment_rate
FROM survey_responses GROUP BY Country
"""


def survey_interference_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often mental health interferes with work, against treatment sought."""
    survey = load_table(spark, data_dir, SURVEY)
    yes, no = F.count_if(F.col("treatment") == "Yes"), F.count_if(F.col("treatment") == "No")
    return (survey.groupBy("work_interfere")
            .agg(yes.alias("treatment_yes"), no.alias("treatment_no"),
                 (F.count(F.lit(1)) - yes - no).alias("treatment_other")))


SURVEY_INTERFERENCE_CROSSTAB_SQL = """
SELECT work_interfere, CAST(count_if(treatment = 'Yes') AS BIGINT) AS treatment_yes,
       CAST(count_if(treatment = 'No') AS BIGINT) AS treatment_no,
       CAST(count(*) - count_if(treatment = 'Yes') - count_if(treatment = 'No') AS BIGINT) AS treatment_other
FROM survey_responses GROUP BY work_interfere
"""


def survey_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per question and answer, in long form; null is an answer."""
    survey = load_table(spark, data_dir, SURVEY).select(*ANSWER_COLUMNS)
    long = survey.unpivot([], list(ANSWER_COLUMNS), "question", "answer")
    return long.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("respondents"))


SURVEY_ANSWER_DISTRIBUTION_SQL = (
    "SELECT question, answer, count(*) AS respondents FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS question, {c} AS answer FROM survey_responses"
                         for c in ANSWER_COLUMNS)
    + ") GROUP BY question, answer")


def survey_double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of submissions equal in everything but the response id: the
    earliest id and the number of copies."""
    survey = load_table(spark, data_dir, SURVEY)
    others = [c for c in survey.columns if c != "response_id"]
    return (survey.groupBy(*others)
            .agg(F.min("response_id").alias("response_id"), F.count(F.lit(1)).alias("copies"))
            .select("response_id", "copies"))


def survey_monthly_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions per calendar month (wall clock) and country."""
    survey = load_table(spark, data_dir, SURVEY)
    month = F.trunc(F.to_date("Timestamp"), "month")
    return survey.groupBy(month.alias("month"), "Country").agg(F.count(F.lit(1)).alias("responses"))


SURVEY_MONTHLY_RESPONSES_SQL = """
SELECT CAST(date_trunc('month', "Timestamp") AS DATE) AS month, Country, count(*) AS responses
FROM survey_responses GROUP BY 1, 2
"""


_SURVEY_OTHER_COLUMNS = ('"Timestamp", Age, Gender, Country, state, '
                         + ", ".join(ANSWER_COLUMNS) + ", comments")

SURVEY_DOUBLE_SUBMISSIONS_SQL = f"""
SELECT min(response_id) AS response_id, count(*) AS copies
FROM survey_responses GROUP BY {_SURVEY_OTHER_COLUMNS}
"""


# Types a text column may turn out to hold, the narrowest first.
COLUMN_TYPES = ("BIGINT", "TIMESTAMP_NTZ")


def typed_from_text(rows: DataFrame, share: float = 0.95) -> DataFrame:
    """Text columns cast to the types that their values show.

    A column takes the first of ``COLUMN_TYPES`` that at least ``share`` of its
    non-null values read as; the few others become null. Columns without such a
    type, or without values, stay text. All rows are looked at, in one pass.
    """
    quoted = {name: F.col(f"`{name}`") for name in rows.columns}
    counts = [F.array(F.count(c), *(F.count(c.try_cast(t)) for t in COLUMN_TYPES)).alias(name)
              for name, c in quoted.items()]
    found = rows.agg(*counts).first()
    casts = []
    for (name, c), (values, *readable) in zip(quoted.items(), found):
        fits = [t for t, n in zip(COLUMN_TYPES, readable) if values and n >= share * values]
        casts.append(c.try_cast(fits[0]).alias(name) if fits else c)
    return rows.select(*casts)


def read_survey_feed(records: DataFrame, first_question: str = "Timestamp") -> DataFrame:
    """Survey answers from CSV records, one per row in ``value``.

    The header is the record whose first field is ``first_question``; it may
    come anywhere and names the columns. Types are found from the data. Empty
    values give no row, empty and missing fields are null, surplus fields are
    ignored, and line breaks and white space inside fields are kept.
    """
    header = records.where(F.col("value").rlike(f'^"?{first_question}"?(,|\\s*$)')).first()
    if header is None:
        raise ValueError(f"no header record that starts with {first_question}")
    names = next(csv.reader([header.value.rstrip("\r\n")]))
    schema = ", ".join(f"`{name}` STRING" for name in names)
    answers = records.where((F.col("value") != "") & (F.col("value") != header.value))
    return typed_from_text(parse_delimited(answers, schema))


def survey_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey's CSV file as a typed table, named by its header."""
    return read_survey_feed(load_table(spark, data_dir, "survey_feed"))


def survey_treatment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey's other questions ranked by how strongly their answers go
    with having sought treatment (Pearson's chi-square of answers against
    treatment; strength is its root per respondent)."""
    questions = [c for c in ANSWER_COLUMNS if c != "treatment"]
    survey = load_table(spark, data_dir, SURVEY).where(F.col("treatment").isin("Yes", "No"))
    answers = survey.unpivot("treatment", questions, "question", "answer").where("answer is not null")
    cells = answers.groupBy("question", "answer").agg(
        F.count_if(F.col("treatment") == "Yes").alias("yes"), F.count_if(F.col("treatment") == "No").alias("no"))
    totals = cells.groupBy("question").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))

    def deviation(seen: str, total: str):
        expected = (F.col("yes") + F.col("no")) * F.col(total) / (F.col("all_yes") + F.col("all_no"))
        return F.when(expected > 0, (F.col(seen) - expected) ** 2 / F.nullif(expected, F.lit(0.0))).otherwise(0.0)

    scores = cells.join(totals, "question").groupBy("question").agg(
        F.sum(F.col("yes") + F.col("no")).alias("respondents"),
        F.sum(deviation("yes", "all_yes") + deviation("no", "all_no")).alias("chi_square"))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, questions))).alias("question"))
    out = every.join(scores, "question", "left").fillna({"respondents": 0, "chi_square": 0.0})
    strength = F.when(F.col("respondents") > 0, F.sqrt(F.col("chi_square") / F.nullif("respondents", F.lit(0)))).otherwise(0.0)
    # One row per question, so ranking them all together is a small window.
    by_strength = Window.orderBy(F.col("strength").desc(), "question")
    return out.withColumn("strength", strength).withColumn("question_rank", F.row_number().over(by_strength))


_DUCK_QUESTIONS = ", ".join(c for c in ANSWER_COLUMNS if c != "treatment")
SURVEY_TREATMENT_DRIVERS_SQL = f"""
WITH a AS (SELECT question, answer, treatment FROM (SELECT treatment, {_DUCK_QUESTIONS} FROM survey_responses
           WHERE treatment IN ('Yes', 'No')) UNPIVOT (answer FOR question IN ({_DUCK_QUESTIONS}))),
c AS (SELECT question, answer, t.treatment, count(*) FILTER (a.treatment = t.treatment) AS o, count(*) AS r
      FROM a, (VALUES ('Yes'), ('No')) t(treatment) GROUP BY 1, 2, 3),
e AS (SELECT *, sum(o) OVER (PARTITION BY question) AS n, sum(o) OVER (PARTITION BY question, treatment) AS k FROM c),
s AS (SELECT question, CAST(any_value(n) AS BIGINT) AS respondents, coalesce(sum((o - r * k / n) ** 2 / nullif(r * k / n, 0)), 0) AS chi
      FROM e GROUP BY 1)
SELECT question, respondents, chi, sqrt(chi / respondents) AS strength,
       CAST(row_number() OVER (ORDER BY sqrt(chi / respondents) DESC, question) AS INTEGER) FROM s
"""


def anonymous_answers(survey: DataFrame, smallest: int = 10) -> DataFrame:
    """Answers that can be published: nobody stands out by age group, gender and
    country, as at least ``smallest`` respondents share each combination.

    Double submissions count once. Where a combination is rarer, the country
    becomes 'Other'; what is still rare then is left out. Ids, times, exact
    ages, states and comments are not published.
    """
    once = survey.drop("response_id").distinct()
    decade = F.floor(F.col("Age") / 10) * 10
    group = F.when(F.col("Age").between(20, 69), F.concat_ws("-", decade.cast("string"), (decade + 9).cast("string"))).otherwise("other")
    known = ["age_group", "Gender", "Country"]
    rows = once.select(group.alias("age_group"), normalize_gender(F.col("Gender")).alias("Gender"), "Country", *ANSWER_COLUMNS)
    counts = rows.groupBy(*known).agg(F.count(F.lit(1)).alias("n"))
    shown = counts.withColumn("shown", F.when(F.col("n") >= smallest, F.col("Country")).otherwise("Other"))
    # Few combinations exist, so their counts are regrouped instead of the answers.
    total = F.sum("n").over(Window.partitionBy("age_group", "Gender", "shown"))
    safe = shown.withColumn("total", total).where(F.col("total") >= smallest).select(*(F.col(c).alias(f"_{c}") for c in known), "shown")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in known))
    return rows.join(safe, same).select("age_group", "Gender", F.col("shown").alias("Country"), *ANSWER_COLUMNS)


def survey_anonymous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey's answers for publication, written as a table that a rerun
    replaces, and read back."""
    path = shared_path(spark, "survey_anonymous_release", data_dir)
    anonymous_answers(load_table(spark, data_dir, SURVEY)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_DUCK_ANSWERS = ", ".join(f'"{c}"' for c in ANSWER_COLUMNS)
SURVEY_ANONYMOUS_RELEASE_SQL = f"""
WITH o AS (SELECT DISTINCT * EXCLUDE (response_id) FROM survey_responses),
g AS (SELECT CASE WHEN Age BETWEEN 20 AND 69 THEN (Age // 10 * 10) || '-' || (Age // 10 * 10 + 9) ELSE 'other' END AS age_group,
    {SURVEY_GENDER_SQL_EXPR} AS label, Country, {_DUCK_ANSWERS} FROM o),
c AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_group, label, Country) >= 10 THEN Country ELSE 'Other' END AS Country) FROM g)
SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY age_group, label, Country) >= 10
"""
