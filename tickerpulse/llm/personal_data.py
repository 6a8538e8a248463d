"""Personal data and secrets in whole texts.

Emails, IP addresses, card numbers and phone numbers are found by their forms. Other
words with digits, and whatever a name like "password" is given, are candidates:
labelers that look at their form, at name lists and at the context vote on each. Expectation-maximisation estimates how reliable the
labelers are from where they agree, and its beliefs train the classifier that decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A search may start where the last match ended, or where no character of the same kind stands before.
_EMAIL_START, _DIGIT_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))", r"(?:\G|(?<![0-9]))"
#: Forms: a sign that a text needs to hold, and the pattern.
PATTERNS = {
    "email": ("@", _EMAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", _DIGIT_START + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: Forms of access keys, digests, and national identity and phone numbers.
_KNOWN = r"(?:AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36}|(?=[0-9]*+[a-f])[0-9a-f]{16,}+|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4})"
KNOWN_FORMS = f"^{_KNOWN}$"
#: Names that stand before secrets and personal numbers, and before harmless ones.
PRIVATE_NAMES = ["account", "api", "auth", "iban", "key", "login", "passport", "password", "passwd", "phone", "pwd", "secret", "ssn", "tel", "token"]
PUBLIC_NAMES = ["chapter", "doi", "figure", "isbn", "issn", "issue", "model", "page", "part", "section", "version"]

# After a colon and a blank, a mere word or small number is most likely prose, as in "the key: the door was open".
_PROSE = r"(?<=:\s{1,3})(?:\p{L}[\p{Ll}'’-]*+|\p{Lu}++|[0-9]{1,3}+)(?![^\s\"'<>.,;:!?)\]}])"
#: What follows a private name and = or :, up to a blank or quote.
_NAMED = (r"(?<=[=:\s\"'>])(?<=[=:][\s\"'>]{0,3})(?<=(?<![A-Za-z])(?i:" + "|".join(PRIVATE_NAMES) + r")[\s\"']{0,3}[=:]{1,2}[\s\"'>]{0,3})"
          rf"(?!{_PROSE})" r"[^\s\"'<>]*[^\s\"'<>.,;:)\]}]")
# Parts of a word joined by / + or . are one word, except that known forms and IP addresses stand alone.
_ADDRESS = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_PART = rf"(?!{_KNOWN}(?![A-Za-z0-9_-])|{_ADDRESS})"
_START = r"(?<![A-Za-z0-9_-])"
#: Words that may be a secret or a number of a person: named ones, known forms, and others of 9 characters or more with a digit. IP addresses match to keep them apart from what follows.
CANDIDATE = (rf"{_NAMED}|{_START}{_KNOWN}(?![A-Za-z0-9_-])|{_START}{_ADDRESS}|{_START}(?=[A-Za-z0-9_/+.-]{{9}})(?=(?:{_PART}[A-Za-z_-]++[/+.]++){{0,8}}+{_PART}[A-Za-z_-]*+[0-9])"
             rf"{_PART}[A-Za-z0-9_-]++(?:[/+.]++{_PART}[A-Za-z0-9_-]++)*+(?:[/+]*+={{1,2}}+)?+")

#: Labelers say yes, no or nothing; how often each answer is expected of harmless and of private words, in parts of all words.
ANSWERS = ("yes", "no", "none")
BEFOREHAND = {"yes": (1, 8), "no": (8, 1), "none": (6, 6)}
LABELERS = ("form", "names", "context", "mixture")
FEATURES = ("size", "alphabet", "names", "context")


def spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern as an array of structs of start, end (exclusive, in characters) and text."""
    text = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    parts = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")))
    none = F.array().cast("array<struct<start:int,end:int,text:string>>")

    def step(so_far, part):
        start = so_far["at"] + part["gap"]
        end = start + F.length(part["match"])
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("text")))).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda end: end["spans"])).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right: every second digit from the right counts double, less 9 if over 9."""
    def counted(place):
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), counted), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"),
        "card": F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def base_spans(text: Column) -> Column:
    """Emails, IP addresses, cards and phones: an array of structs of kind, start and end, by kind and start."""
    def of_kind(kind, sign, pattern):
        found = F.filter(spans(text, pattern), lambda s: _valid(kind, s["text"]))
        found = F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        needs = text.contains(sign) if sign else text.rlike("[0-9]")
        return F.when(needs, found).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))

    return F.concat(*[of_kind(kind, *form) for kind, form in PATTERNS.items()])


def candidates(text: Column, taken: Column) -> Column:
    """Words that may be private outside the spans ``taken``, with the answers of the labelers and the features of the classifier."""
    def judged(span):
        word = span["text"]
        before = F.lower(F.substr(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24))))
        digits = F.length(F.regexp_replace(word, "[^0-9]", "")) / F.length(word)

        def answer(yes, no):
            return F.when(yes, "yes").when(no, "no").otherwise("none")

        named = r"(?:^|[^a-z])(?:{})[^a-z]*$"
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"),
            answer(word.rlike(KNOWN_FORMS), word.rlike("^([0-9]+|[^0-9]*[0-9][^0-9]*)$")).alias("form"),
            answer(before.rlike(named.format("|".join(PRIVATE_NAMES))), before.rlike(named.format("|".join(PUBLIC_NAMES)))).alias("names"),
            answer(before.rlike(r"[=:]\s*[\"']?$"), F.lit(False)).alias("context"),
            answer(digits.between(0.15, 0.9) & (F.length(word) >= 16), (digits > 0) & (digits < 0.15)).alias("mixture"),
            F.when(F.length(word) < 16, "short").when(F.length(word) < 24, "middle").otherwise("long").alias("size"),
            F.when(word.rlike("^[0-9-]+$"), "digits").when(word.rlike("^[0-9a-f]+$"), "hex").when(word.rlike("^[0-9A-Z]+$"), "capitals").otherwise("mixed").alias("alphabet"))

    free = F.filter(spans(text, CANDIDATE), lambda s: ~s["text"].rlike(f"^{_ADDRESS}$") & ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    return F.when(text.rlike("[0-9=:]"), F.transform(free, judged))


def estimate(patterns: list[dict], rounds: int = 50) -> dict[str, dict[str, float]]:
    """Train the classifier from how often each pattern of answers and features occurs.

    Expectation-maximisation: each labeler answers on its own, given whether a word is
    private. Returns, for each feature and value, the log of how much it speaks for
    private; ``prior`` holds what speaks for it beforehand.
    """
    expected = 1 + sum(row["count"] for row in patterns) / 100
    belief = [1 / (1 + math.exp(sum((row[name] == "no") - (row[name] == "yes") for name in LABELERS))) for row in patterns]
    for _ in range(rounds):
        rates = {name: {answer: [expected * n for n in BEFOREHAND[answer]] for answer in ANSWERS} for name in LABELERS}
        totals = [1.0, 1.0]
        for row, private in zip(patterns, belief):
            for side, share in enumerate((1 - private, private)):
                totals[side] += share * row["count"]
                for name in LABELERS:
                    rates[name][row[name]][side] += share * row["count"]
        sums = {name: [sum(r[side] for r in rates[name].values()) for side in (0, 1)] for name in LABELERS}
        belief = []
        for row in patterns:
            odds = math.log(totals[1] / totals[0]) + sum(
                math.log(rates[name][row[name]][1] / sums[name][1] * sums[name][0] / rates[name][row[name]][0]) for name in LABELERS)
            belief.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
    seen: dict = {name: defaultdict(lambda: [1.0, 1.0]) for name in FEATURES}
    totals = [1.0, 1.0]
    for row, private in zip(patterns, belief):
        for side, share in enumerate((1 - private, private)):
            totals[side] += share * row["count"]
            for name in FEATURES:
                seen[name][row[name]][side] += share * row["count"]
    weights = {name: {value: math.log(yes / totals[1] * totals[0] / no) for value, (no, yes) in values.items()} for name, values in seen.items()}
    return weights | {"prior": {"": math.log(totals[1] / totals[0])}}


def train_classifier(docs: DataFrame) -> dict[str, dict[str, float]]:
    """Train on all candidates of the column ``text``. Answers and features have at most 3,888 patterns, so that few rows are counted."""
    found = docs.select(F.col("text").cast("string").alias("text")).withColumn("taken", base_spans(F.col("text")))
    found = found.select(F.explode(candidates(F.col("text"), F.col("taken"))).alias("word")).select("word.*")
    names = list(dict.fromkeys(LABELERS + FEATURES))
    return estimate([row.asDict() for row in found.groupBy(*names).count().orderBy(*names).collect()])


def add_spans(docs: DataFrame, classifier: dict[str, dict[str, float]]) -> DataFrame:
    """Add a column ``spans`` to documents: structs of kind, start and end; base kinds first, then ``secret``.

    ``base_spans`` holds the base kinds alone. Columns of these names are replaced, others
    stay. A null or empty text has no spans, repeated rows stay repeated, and an empty
    table stays empty.
    """
    def private(word):
        odds = F.lit(classifier["prior"][""])
        for name in FEATURES:
            case = F.lit(0.0)
            for value, weight in classifier[name].items():
                case = F.when(word[name] == value, F.lit(weight)).otherwise(case)
            odds = odds + case
        return odds > 0

    text = F.col("text").cast("string")
    found = F.filter(candidates(text, F.col("base_spans")), private)
    found = F.transform(found, lambda s: F.struct(F.lit("secret").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return (docs.withColumn("base_spans", F.coalesce(base_spans(text), none))
            .withColumn("spans", F.concat("base_spans", F.coalesce(found, none))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data and secrets in every whole text.

    docs: ``doc_id``, ``text``; other columns are ignored. Returns a row per input row:
    ``doc_id``, ``base_spans`` and ``spans``, arrays of structs of ``kind``, ``start`` and
    ``end`` in characters, end exclusive. Base kinds are email, ip, card and phone; ``spans``
    adds those of kind ``secret`` that the trained classifier takes for private.

    A null or empty text has no spans. Repeated rows stay repeated. An empty table gives
    an empty result.
    """
    return add_spans(docs.select("doc_id", "text"), train_classifier(docs)).drop("text")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of base kinds for each document, and its spans as text ``kind:start:end``, comma-joined."""
    def joined(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    def step(so_far, span):
        after = span["start"] >= so_far["at"]
        kept = F.concat(so_far["text"], F.substr(text, so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0))), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(span["end"], so_far["at"]).alias("at"), F.when(after, kept).otherwise(so_far["text"]).alias("text"))

    by_start = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    whole = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda end: F.concat(end["text"], F.substr(text, end["at"] + 1)))
    return F.when(F.size(found) > 0, whole).otherwise(text)
