"""Personal data in texts: rules, and a boosted-tree judge of looser candidates.

Mail addresses, network addresses, card and phone numbers in their usual form are
found by rules with exact checks. Two further generators propose anything that
might be such data, overlapping the rules' spans and each other: digits in any
grouping, and mail addresses in spoken or spaced form. Gradient-boosted trees
judge each proposal by its format and by the words ahead of it. They learn from the
proposals themselves, without the marks that the rules ask for (see :func:`unmarked`):

- positive examples are those on which a rule with its exact check agrees;
- negative ones are those that an exact check refutes, and those in formats that
  rules seldom confirm;
- the rest look like confirmed data that lacks its mark. They teach nothing: the
  judge is there to decide on them.

On held-out values each generator gets the lowest score threshold at which its
selections are precise enough; proposals above it are added to the rules' spans,
which always stay.

Trees are fitted on about ``TRAINING`` proposals at most, half of them of either
label; thresholds are set on, and scores given to, all of them.

Defined results for odd input: a null text counts as empty; rows that repeat an id
or have none are searched alike; where no rule confirms any proposal there is nothing
to learn from and the rules' spans are the result; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavel.llm import spans
from kavel.llm.text import or_empty
from kavel.session import materialize

#: Proposals that the trees are fitted on, about.
TRAINING = 20_000

#: Share of a generator's selections on held-out values that a rule must agree with.
PRECISION = 0.98

#: Share of a format's proposals that rules must confirm for the others to be left open.
CONFIRMED = 0.2

#: Parts into which the proposals of one format are split when they meet its share.
PARTS = 32

#: Characters of text in which overlapping spans are looked for together.
STRETCH = 64

#: Steps of the score threshold.
STEPS = 200


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    back = F.reverse(digits)

    def weigh(i: Column) -> Column:
        d = F.substr(back, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weigh), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _start_of(characters: str) -> str:
    """Lets a match start only where a run of ``characters`` does, so long runs are read once."""
    return rf"(?:\G|(?<![{characters}]))[{characters}]++"


# Quantifiers are possessive: the parts can't give back characters to each other's
# benefit, and the search needs no stack for long runs.
EMAIL = _start_of("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = _start_of("0-9") + r"(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

BASE_KINDS = ("email", "ip", "card", "phone")

#: What the looser generators propose.
DIGITS = r"[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"
SPOKEN = _start_of("A-Za-z0-9._%+-") + r"\x20?(?:@|[\[(]at[\])]|\x20at\x20)\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++"

WIDE_KINDS = ("digits", "spoken")

#: Words that tell what follows.
CUES = ("tel|phone|call|fax|mobile", "card|visa|credit|pay", "mail|contact|write", "host|server|addr|ip", "order|invoice|ref|isbn|version|no\\.|id")


def rule_spans(text: Column) -> Column:
    """The spans of the rules with exact checks."""

    def kept(kind: str, pattern: str, valid) -> Column:
        return F.filter(spans.matches(text, kind, pattern), lambda s: valid(s["value"]))

    octets = lambda value: F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255
    )
    found = [
        spans.matches(text, "email", EMAIL),
        kept("ip", IP, octets),
        kept("card", CARD, lambda value: F.length(_digits(value)).between(12, 19) & passes_luhn(_digits(value))),
        kept("phone", PHONE, lambda value: F.length(_digits(value)).between(9, 15)),
    ]
    return spans.in_order(F.flatten(F.array(*found)), BASE_KINDS)


def proposals(text: Column) -> Column:
    return F.concat(spans.matches(text, "digits", DIGITS), spans.matches(text, "spoken", SPOKEN))


def unmarked(value: Column) -> Column:
    """A proposed text with spelled-out signs of a mail address as the signs themselves."""
    for written, sign in (
        (r"\x20?[\[(]at[\])]\x20?|\x20at\x20(?=[A-Za-z0-9-]+\x20dot\x20)", "@"),
        (r"\x20?[\[(]dot[\])]\x20?|\x20dot\x20", "."),
    ):
        value = F.regexp_replace(value, written, sign)
    return value


def format_of(span: Column) -> Column:
    """Digits of a number as 9; words of a mail address as a, however many there are."""
    words = F.regexp_replace(F.regexp_replace(unmarked(span["value"]), "[A-Za-z0-9_%+-]+", "a"), r"a(?:\.a)+", "a")
    return F.when(span["kind"] == "spoken", words).otherwise(F.regexp_replace(span["value"], "[0-9]", "9"))


def refuted(span: Column) -> Column:
    """Whether a proposal that no rule confirms has all that a rule asks for but fails its check."""
    value, size = span["value"], F.length(_digits(span["value"]))
    card = F.regexp_like(value, F.lit(r"^[0-9](?:[\x20-]?[0-9])*+$")) & size.between(12, 19)
    address = F.regexp_like(value, F.lit(r"^[0-9]+(?:\.[0-9]+){3}$"))
    return (span["kind"] == "digits") & (card | address | F.endswith(span["before"], F.lit("+")))


def features(span: Column) -> Column:
    """Format of the proposed text and cues ahead of it, as a vector.

    What only a rule demands, such as a phone number's plus sign or a card's check
    digit, is left out: the judge is there for data that lacks it.
    """
    value, before = unmarked(span["value"]), F.regexp_replace(F.lower(span["before"]), r"\+$", "")
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    longest = F.coalesce(F.array_max(F.transform(groups, lambda g: F.length(g))), F.lit(0))
    numbers = [
        F.length(value),
        F.length(_digits(value)),
        F.size(groups),
        longest,
        F.length(F.coalesce(F.try_element_at(groups, F.lit(1)), F.lit(""))),
        F.length(F.coalesce(F.try_element_at(groups, F.lit(-1)), F.lit(""))),
        *[F.length(value) - F.length(F.replace(value, F.lit(c), F.lit(""))) for c in " -.()/@"],
        (span["kind"] == "spoken"),
        F.regexp_like(before, F.lit("[0-9]$")),
        F.regexp_like(before, F.lit("[a-z]$")),
        F.regexp_like(before, F.lit("[:=#]\\s*$")),
        *[F.regexp_like(before, F.lit(rf"\b(?:{cue})")) for cue in CUES],
    ]
    return array_to_vector(F.array(*[n.cast("double") for n in numbers]))


def _proposed(found: DataFrame) -> DataFrame:
    """``row, span, agreed``: every proposal, and whether a span of the rules overlaps it.

    Spans meet in the stretches of text that they touch, each of which holds few.
    """

    def touched(start: str, end: str) -> Column:
        return F.explode(F.expr(f"sequence({start} div {STRETCH}, ({end} - 1) div {STRETCH})"))

    wide = found.select("row", F.posexplode("wide").alias("nth", "span"))
    places = wide.select("row", "nth", "span.start", "span.end", touched("span.start", "span.end").alias("stretch"))
    rules = found.select("row", F.explode("base").alias("rule"))
    rules = rules.select("row", F.col("rule.start").alias("from"), F.col("rule.end").alias("to"), touched("rule.start", "rule.end").alias("stretch"))
    agreed = places.join(rules, ["row", "stretch"]).where("from < end AND start < to").select("row", "nth", F.lit(True).alias("agreed")).distinct()
    return wide.join(agreed, ["row", "nth"], "left").select("row", "span", F.coalesce("agreed", F.lit(False)).alias("agreed"))


def labelled(proposed: DataFrame) -> DataFrame:
    """``row, span, agreed, label``: 1 for confirmed proposals, 0 for negative examples, else null."""
    span = F.col("span")
    format_ = F.xxhash64(span["kind"], format_of(span))
    told = proposed.withColumn("label", F.when(F.col("agreed"), 1.0).when(refuted(span), 0.0)).withColumn("format", format_)
    counted = told.where("label IS NULL OR label = 1").groupBy("format").agg(F.avg(F.col("agreed").cast("int")).alias("share"))
    common = counted.where((F.col("share") >= CONFIRMED) & (F.col("share") < 1)).select(
        "format", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), F.lit(True).alias("open")
    )
    told = told.withColumn("part", F.pmod(F.xxhash64("row", span["start"]), F.lit(PARTS)).cast("int")).join(common, ["format", "part"], "left")
    return told.select("row", "span", "agreed", F.when(F.col("label").isNull() & F.col("open").isNull(), 0.0).otherwise(F.col("label")).alias("label"))


@dataclass
class Judge:
    """Fitted trees and, for each generator that reached the precision asked for, its threshold."""

    trees: object
    thresholds: dict[str, float]

    def score(self, examples: DataFrame) -> DataFrame:
        return self.trees.transform(examples).withColumn("score", vector_to_array("probability")[1])

    def selects(self) -> Column:
        each = [(F.col("span.kind") == kind) & (F.col("score") >= least) for kind, least in self.thresholds.items()]
        return reduce(Column.__or__, each, F.lit(False))


def fit_judge(examples: DataFrame) -> Judge | None:
    """Learns from ``examples(span, label, features)``; None if there is no positive one."""
    held_out = F.xxhash64("span.value") % 5 == 0  # equal values fall on one side
    fitted = examples.where(~held_out & F.col("label").isNotNull())
    sizes = {r.label: r["count"] for r in fitted.groupBy("label").count().collect()}
    if 1.0 not in sizes:
        return None
    share = F.when(F.col("label") == 1, TRAINING / 2 / sizes[1.0]).otherwise(TRAINING / 2 / sizes.get(0.0, 1))
    sample = fitted.where(F.xxhash64("span.value", "span.before", "span.start") / F.lit(2.0**64) + 0.5 < share)
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1, checkpointInterval=-1).fit(sample.select("label", "features"))
    judge = Judge(trees, {})
    steps = (
        judge.score(examples.where(held_out & F.col("label").isNotNull()))
        .groupBy(F.col("span.kind").alias("kind"), F.floor(F.col("score") * STEPS).alias("step"))
        .agg(F.count(F.lit(1)).alias("all"), F.sum("label").alias("agreed"))
        .collect()
    )
    seen: dict[str, tuple] = {}
    for r in sorted(steps, key=lambda r: -r.step):
        selected, agreed = seen.get(r.kind, (0, 0))
        seen[r.kind] = selected, agreed = selected + r["all"], agreed + r.agreed
        if agreed >= PRECISION * selected:
            judge.thresholds[r.kind] = r.step / STEPS
    return judge


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, spans`` for every row; spans are in order of start, then of their kinds."""
    text = or_empty(text_column)
    found = materialize(
        docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
            F.monotonically_increasing_id().alias("row"), "id", rule_spans(F.col("text")).alias("base"), proposals(F.col("text")).alias("wide")
        ),
        "personal-data",
    )
    examples = materialize(labelled(materialize(_proposed(found), "personal-data-proposals")), "personal-data-examples").withColumn("features", features(F.col("span")))
    judge = fit_judge(examples)
    if judge is None:
        return found.select("id", F.col("base").alias("spans"))
    added = (
        judge.score(examples.where("NOT agreed"))
        .where(judge.selects())
        .groupBy(F.col("row").alias("__row"))
        .agg(F.collect_list("span").alias("added"))
    )
    every = F.concat("base", F.coalesce("added", spans.no_spans()))
    return found.join(added, F.col("row") == F.col("__row"), "left").select("id", spans.in_order(every, BASE_KINDS + WIDE_KINDS).alias("spans"))
