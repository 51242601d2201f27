"""Personal data in text: exact patterns, plus look-alikes chosen by boosted trees.

Spans of four kinds are found with strict patterns and checks. Wider patterns
then propose more candidates, such as a phone number without its country code.
Boosted trees learn from the values of all documents which of them are personal data:
values rewritten in formats that the strict patterns miss are the examples, and
numbers and words of similar form, such as order numbers, versions and lists, are the
counterexamples. Each kind's threshold is set so that nearly all held-out candidates
above it are examples. Candidates above it that touch no strict span are added.

Everything runs on DataFrame expressions within the row. The fitted trees become
an expression too, so no row is shuffled for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table, written

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the plain patterns: the same matches in time proportional to the text.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![^\s<(\[])[^\s@<>()\[\]]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?)(?:[(\[]dot[)\]]|[^\s@<>()\[\]]){2,254}(?<=[\p{L}0-9])",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\x20?[(\[]?(?:dot|[.,-])[)\]]?\x20?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20._/-]{1,3}[0-9]{2,6}){2,4})(?![0-9])",
    "phone": r"(?<![0-9.-])(?<![0-9]\x20)\(?[0-9]{2,4}\)?[\x20.-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,4}(?!\x20?[0-9.-][0-9])(?![0-9-])",
}
FEATURES = ("email", "ip", "card", "checks", "year", "first", "length", "digits", "letters", "dots", "commas", "spaces", "dashes",
            "brackets", "after_word", "before_word", "cue")
# Made-up values, so that each kind has examples even where a corpus has none in the strict format.
SEEDS = {"email": ["jo.doe@mail.example.org", "info@example.com"], "ip": ["192.0.2.17", "10.20.130.4"],
         "card": ["4111111111111111", "5555555555554444"], "phone": ["+1 (743) 555-3824", "+1 (212) 555-0147"]}
_SPANS = "array<struct<kind:string,start:long,end:long,value:string>>"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern`` with their positions in code points, end exclusive."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        one = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["hit"].alias("value")))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], one.cast(_SPANS))).alias("spans"))

    empty = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _passes(span: Column) -> Column:
    """The checks that a strict match must pass besides its pattern."""
    value, digits = span["value"], F.regexp_replace(span["value"], "[^0-9]", "")
    octets = F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3)
                      & (F.right(p, F.lit(3)).cast("int") <= 255))
    return (F.when(span["kind"] == "ip", octets)
            .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def strict_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``: the strict spans by kind, then start."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.withColumn("base", F.concat(*[_spans(text, k, STRICT[k]) for k in KINDS]))
    return found.withColumn("base", F.filter("base", _passes))


def _features(span: Column, text: Column) -> Column:
    """Format and context of a span, in the order of ``FEATURES``."""
    kind, value = span["kind"], span["value"]
    count = lambda pattern: (F.length(value) - F.length(F.regexp_replace(value, pattern, ""))).cast("double")
    before = F.lower(F.substring(text, F.greatest(span["start"] - 23, F.lit(1)).cast("int"), F.least(span["start"], F.lit(24)).cast("int")))
    after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(1))
    flag = lambda c: c.cast("double")
    plain = F.struct(kind.alias("kind"), F.when(kind == "ip", F.regexp_replace(value, "[^0-9]+", ".")).otherwise(value).alias("value"))
    return F.array(flag(kind == "email"), flag(kind == "ip"), flag(kind == "card"), flag(_passes(plain)), flag(value.rlike("^(19|20)[0-9]{2}[^0-9]")),
                   F.length(F.regexp_extract(value, "[0-9]+", 0)).cast("double"), F.length(value).cast("double"), count("[0-9]"),
                   count(r"\p{L}"), count(r"\.|[(\[]dot[)\]]"), count(","), count(" "), count("-"), count(r"[()\[\]]"),
                   flag(after.rlike(r"[\p{L}\p{N}]")), flag(before.rlike(r"[\p{L}\p{N}]$")),
                   flag(before.rlike("mail|phone|tel|call|fax|contact|write")))


def wide_spans(docs: DataFrame) -> DataFrame:
    """``docs``, which has ``base``, with ``wide``: candidates with features; ``strict`` marks those that touch a strict span."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    touches = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    docs = docs.withColumn("wide", F.concat(*[_spans(text, k, p) for k, p in WIDE.items()]))
    return docs.withColumn("wide", F.transform("wide", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), touches(s).alias("strict"),
        _features(s, text).alias("x"))))


def _rewritten(kind: Column, value: Column) -> Column:
    """``(value, label)`` of a strict value in other formats (1), and of look-alikes made from it (0)."""
    put = lambda v, pattern, new: F.regexp_replace(v, pattern, new)
    digits = put(value, "[^0-9]", "")
    part = lambda start, n: F.rpad(F.substring(digits, start, n), n, "7")
    local = put(value, r"^\+[0-9]{1,3}[ .-]*", "")
    bare = put(put(local, "[()]", ""), "[ .-]+", "-")
    last = F.right(digits, F.lit(1))
    wrong = F.concat(put(digits, ".$", ""), F.translate(last, "0123456789", "1234567890"))
    grouped = lambda v: [put(v, "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in (".", "/", " - ", "  ", " ", "-")]
    forms = {
        "email": ([put(value, "@", mark) for mark in (" [at] ", "(at)", "[at]", "@ü")] + [put(put(value, "@", " [at] "), r"\.", "[dot]")],
                  [put(value, "@.*", mark) for mark in ("@home", " (at) noon", "[at]work")] + [F.concat(F.length(value).cast("string"), F.lit("@€4.50"))]),
        "ip": ([put(value, r"\.", mark) for mark in ("[.]", "(.)", "[dot]", " . ")],
               [put(value, r"\.", mark) for mark in (", ", ",", "-", " - ")] + [put(put(value, "^[0-9]+", "731"), r"\.", mark) for mark in (".", "[.]")]),
        "card": ([digits, *grouped(digits)], [wrong, *grouped(wrong)]),
        "phone": ([local, bare, put(bare, "-", "."), put(bare, "-", " "), F.concat(F.lit("0"), bare)],
                  [F.concat(F.lit("2024-"), part(4, 4), F.lit("-"), part(7, 4)), F.concat(F.lit("19"), part(3, 2), F.lit(" 19"), part(5, 2), F.lit(" 20"), part(7, 2)),
                   F.concat(part(3, 2), F.lit("."), part(4, 3), F.lit("."), part(7, 4)), F.concat(part(3, 4), F.lit("-"), part(5, 4), F.lit("-"), part(7, 3))]),
    }
    listed = {k: F.array(*[F.struct(v.alias("value"), F.lit(label).alias("label")) for label, vs in ((1.0, yes), (0.0, no)) for v in vs])
              for k, (yes, no) in forms.items()}
    return F.when(kind == "email", listed["email"]).when(kind == "ip", listed["ip"]).when(kind == "card", listed["card"]).otherwise(listed["phone"])


def labelled_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, kind, label, x)``: candidates found in rewritten strict values and look-alikes, each between the text around it."""
    seeds = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"), F.lit(v).alias("value"))
                      for k, vs in SEEDS.items() for v in vs])
    # One document in 32 also takes the made-up values.
    values = F.when(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(32)) == 0, F.concat("base", seeds)).otherwise(F.col("base"))
    rows = strict_spans(docs).select("doc_id", F.col("text").alias("whole"), F.explode(values).alias("b"))
    start = F.greatest(F.col("b.start") - 29, F.lit(1)).cast("int")
    rows = rows.select("doc_id", F.col("b.kind").alias("kind"), F.explode(_rewritten(F.col("b.kind"), F.col("b.value"))).alias("v"),
                       F.substring("whole", start, F.least(F.col("b.start"), F.lit(30)).cast("int")).alias("before"),
                       F.substring("whole", (F.col("b.end") + 1).cast("int"), F.lit(10)).alias("after"))
    # Text that follows a value put at the start is set apart from it.
    gap = F.when(F.col("before") == "", F.lit(" ")).otherwise(F.lit(""))
    rows = rows.withColumn("text", F.concat("before", "v.value", gap, "after")).withColumn("base", F.array().cast(_SPANS))
    at = F.length("before")
    inside = lambda s: (s["kind"] == F.col("kind")) & (s["start"] < at + F.length("v.value")) & (s["end"] > at)
    return wide_spans(rows).select("doc_id", "kind", F.col("v.label").alias("label"), F.explode(F.filter("wide", inside)).alias("s")) \
        .select("doc_id", "kind", "label", F.col("s.x").alias("x"))


@dataclass(frozen=True)
class SpanModel:
    """Trees as ``(weight, nested (feature, threshold, left, right) or value)``, and a threshold for each kind."""

    trees: list[tuple[float, tuple | float]]
    thresholds: dict[str, float]


def _tree(node) -> tuple | float:
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return (split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild()))


def _margin(x: Column, node: tuple | float) -> Column:
    if isinstance(node, float):
        return F.lit(node)
    feature, threshold, left, right = node
    return F.when(x[feature] <= threshold, _margin(x, left)).otherwise(_margin(x, right))


def counted_examples(docs: DataFrame) -> DataFrame:
    """``(test, kind, label, features, n)``: how many of the documents' labelled candidates are equal in all of these.

    Candidates look alike in a limited number of ways, so this table stays small however many documents
    there are. ``test`` marks those of a third of the documents.
    """
    rows = labelled_spans(docs.select("doc_id", "text")).select(
        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("test"), "kind", "label",
        *[F.col("x")[i].alias(f"x_{n}") for i, n in enumerate(FEATURES)])
    # Sorted, so that the same documents always give the same trees.
    return rows.groupBy(rows.columns).agg(F.count("*").cast("double").alias("n")).sortWithinPartitions(rows.columns)


def fit_span_model(docs: DataFrame, precision: float = 0.98) -> SpanModel:
    """Fit on the values of all documents.

    A third of the documents sets the thresholds. Without any document the model has
    no trees and adds nothing.
    """
    rows = written(counted_examples(docs), "span-examples")
    train = rows.where("NOT test")
    if train.select("label").distinct().count() < 2:
        return SpanModel([], {})
    assemble = VectorAssembler(inputCols=[f"x_{n}" for n in FEATURES], outputCol="features")
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=7, weightCol="n").fit(assemble.transform(train))
    scored = model.transform(assemble.transform(rows.where("test"))).select(
        "kind", "label", "n", F.floor(100 * vector_to_array("probability")[1]).alias("score"))
    counts = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("all")).collect()
    thresholds = {}
    for kind in WIDE:
        hits = total = 0
        for row in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["score"]):
            hits, total = hits + row["hits"], total + row["all"]
            if hits >= precision * total:
                thresholds[kind] = row["score"] / 100
    trees = [(float(w), _tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)]
    return SpanModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: the strict spans, and these with the model's, by kind, then start.

    Null and empty texts have no spans. Input columns of those names are replaced.
    """
    docs = strict_spans(docs.drop("base", "spans", "wide"))
    if not model.thresholds:
        return docs.withColumn("spans", F.transform("base", lambda s: s.dropFields("value")))
    score = lambda s: 1 / (1 + F.exp(-2 * sum((w * _margin(s["x"], t) for w, t in model.trees), F.lit(0.0))))
    least = F.create_map(*[F.lit(x) for kv in model.thresholds.items() for x in kv])
    added = F.filter("wide", lambda s: ~s["strict"] & (score(s) >= F.element_at(least, s["kind"])))
    spans = F.concat(F.transform("base", lambda s: s.dropFields("value")), F.transform(added, lambda s: s.dropFields("strict", "x")))
    order = F.array(*[F.lit(k) for k in KINDS])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"], s["end"], s["kind"])))
    return wide_spans(docs).withColumn("spans", ranked).drop("wide")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``spans`` replaced in ``text`` by marks like ``<EMAIL>``; overlapping spans share one."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        apart = F.concat(state["out"], gap, F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] < state["at"], state["out"]).otherwise(apart).alias("out"))

    whole = F.aggregate(ordered, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return docs.withColumn("text", F.when(F.size("spans") > 0, whole).otherwise(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Strict counts, a digest of the strict spans and the list of all spans of every document."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
