"""Personal data: candidate spans, judged by gradient-boosted trees.

Generators with high recall propose spans, which may overlap.  Those in a strict
format (the base spans) are always reported.  The rest, such as phone numbers
without a country code or addresses written with "at", are ambiguous: boosted trees
look at their format and context, and a span is reported when its score reaches a
threshold that kept a given precision on texts the trees had not seen.

There are no labelled spans to learn from.  For e-mail the trees learn from the
addresses in the texts, and from prose that only has the shape of one.  For numbers, and for
addresses with a written "at", they learn from made-up sentences.  In these the words around a number
say what it is: the same digits can be a phone number or an order number.  Some of these sentences are kept to set the thresholds.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import packed, read_table, stored, text_of

KINDS = ("email", "ip", "card", "phone")
REAL_WEIGHT = 20_000  # what all spans of the texts weigh together at most, so that made-up sentences still count
PRECISION = 0.95

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run is entered at its start only: its later digits can't do better.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looser shapes, which need a judgement.
_LOOSE = {
    "email": re.compile(
        r"(?<![\w.+-])[\w.+-]{1,64}+\x20?(?:@|\(at\)|\[at\]|\x20at\x20)\x20?[\w-]{1,63}+"
        r"(?:(?:\.|\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?)[\w-]{1,63}+){0,5}"
        r"\x20?(?:\.|\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z]{2,24}\b"
    ),
    "ip": re.compile(
        r"(?<![\w:.])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
        r"|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5}::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5})?)(?![\w:])"
    ),
    "phone": re.compile(r"(?<![0-9+.,/-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20./-]{1,2}[0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9]|[.,/-][0-9])"),
}
# A domain's ending follows its dot at once, unless the dot is written as a word.
_ENDING = re.compile(r"(?:\.|(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?)([A-Za-z]{2,24})$")
_MARKED = re.compile(r"@|\(at\)|\[at\]|\(dot\)|\[dot\]|\x20dot\x20")
_GENERIC_ENDINGS = frozenset(
    "com org net edu gov mil int info biz name pro aero coop museum jobs mobi travel tel cat asia post arpa "
    "app dev xyz online site shop store blog tech cloud email club top live news world".split()
)
_NOT_NAMES = frozenset("me us you him her it them".split())
_HINTS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "pay"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "dial", "ring", "text", "reach", "contact", "whatsapp", "number is"),
}
_OTHER_NUMBERS = (
    "order", "invoice", "isbn", "part", "ref", "serial", "account", "version", "page", "year", "item", "score", "total",
    "population", "id", "code", "no.", "ticket", "batch", "model", "case", "tracking", "between", "about", "over", "sum",
)

# Made-up sentences around a number or an address.  The phone numbers among them are spread over several countries' ways to write them.
_PHONES = ("555 ### ####", "(555) ###-####", "555-###-####", "555.###.####", "020 #### ####", "0161 ### ####", "030 #### ####", "(030) #### ###", "01632 ### ###")
_PHONE_PHRASES = (
    "Phone {} for details", "Call {} after six", "call me on {}", "Tel. {}", "tel: {}", "Mobile: {}", "Fax {} or write", "Dial {} and wait",
    "You can reach us at {} all day", "text me: {}", "Contact: Jo Doe, {}", "My number is {} now", "ring {} at noon", "Her phone is {}", "{} is my phone", "We moved. {}", "{}", "Jo Doe {}",
)
_FIGURES = ("1### 1### 20##", "2##-####-####", "1## 000 000", "## ### ###", "978-####-####")
_FIGURE_PHRASES = (
    "Order {} was sent", "order number {}", "Invoice {} is due", "ISBN {}", "Part no. {}", "Item {} is sold out", "Reference {}", "Serial {} on the back",
    "Account {} was closed", "Version {} is out", "The years {} were dry", "A total of {} came", "a population of {}", "Ticket {} is open", "Tracking code {}", "Batch {}", "between {} people", "case id {}",
)
_HOSTS = ("2001:db8:#:#:#:#:#:#", "2001:db8::#", "fe80::#:#", "2001:db8:#::#:#")
_HOST_PHRASES = ("The host {} is down", "Address {}", "connect to {} now", "{}", "from {} today", "ip={}", "server {}", "ping {} failed")
_PAIRS = ("##:##:##:##:##:##:##:##", "1#::2#", "#::")
_ADDRESSES = ("jo.doe## at mail.example.com", "jo (at) example (dot) com", "jo# [at] example.org", "jo_#@example .org", "jo.d at example dot net")
_ADDRESS_PHRASES = ("ask {} now", "write to {}", "{}", "Jo Doe, {}", "e-mail: {}", "questions go to {}", "contact {} today", "see {}", "sent by {}")
_PROSE = ("looking at home. The", "is at noon. It", "Look at example.com", "us at example.com", "met at school. They")
_PROSE_PHRASES = ("They {}", "{}", "We {} again", "contact {}", "Then write {}", "Lunch {}", "mail sent {}", "call {}", "so {}")
_PAIR_PHRASES = ("The print {} is known", "Key {}", "see {} there", "{}", "fingerprint {}", "class {}", "slice {}", "in {} we trust")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int, bool]]:
    """Addresses, found from their @: the name reaches back as far as its characters go."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            last = domain.end()
            yield start, last, True
        at = text.find("@", at + 1)


def strict_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """``kind, start, end, valid`` of all matches of the strict formats; those that fail their check are not valid."""
    for start, end, valid in _emails(text):
        yield "email", start, end, valid
    for m in _IP.finditer(text):
        yield "ip", m.start(), m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if len(digits) >= 9:
            yield "card", m.start(), m.end(), 13 <= len(digits) <= 19 and luhn(digits)
    for m in _PHONE.finditer(text):
        yield "phone", m.start(), m.end(), 9 <= len(_digits(m.group())) <= 15


def written_as_address(span: str, before: str) -> bool:
    """Whether a loose span can be an e-mail address, rather than prose such as "looking at home. The".

    It needs a known domain ending (two letters are a country's).  If only a plain "at" joins
    its parts, as in "look at example.com", the name must also look like one.
    """
    ending = _ENDING.search(span)
    if not ending or ending[1].istitle() or not (len(ending[1]) == 2 or ending[1].lower() in _GENERIC_ENDINGS):
        return False
    name = span.split(" at ")[0].strip()
    announced = "mail" in before[-12:].lower() and name.lower() not in _NOT_NAMES
    return bool(_MARKED.search(span) or re.search(r"[\d._+-]", name)) or announced


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span, and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    # Length and digits say nothing about an e-mail address.
    numbers = "" if kind == "email" else span
    digits = _digits(numbers)
    groups = re.split("[^0-9]+", numbers)
    return [
        *(float(kind == k) for k in KINDS),
        float(min(len(numbers), 200)),
        float(min(len(digits), 40)),
        len(digits) / len(span),
        float(len(digits) > 1 and len(digits) < 40 and luhn(digits)),
        float(max(int(g[:9] or 0) for g in groups) <= 255),
        float(min(len(groups), 20)),
        float(span.startswith("+")),
        float(any(hint in before[-25:].lower() for hint in _HINTS[kind])),
        float(any(hint in before[-25:].lower() for hint in _OTHER_NUMBERS)),
        float(kind == "phone" and span[:1] in "0("),
        float(kind == "ip" and max(map(len, re.split("[:.]", span))) > 2),
        float(len(groups[0])),
        float(len(groups[-1])),
        float(before[-1:].isalnum() or after[:1].isalnum()),
        float(before[-1:] in ("=", '"', "#", "/", ":")),
        sum(c.isdigit() for c in before + after) / 60,
        float(kind == "email" and written_as_address(span, before)),
    ]


def _merged(spans: Iterator[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def candidates(text: str) -> list[tuple[str, int, int, bool | None, list[float]]]:
    """All proposed spans: ``kind, start, end, valid, features``; ``valid`` is None for the looser shapes.

    Prose that only has the shape of an e-mail address is not valid: the trees learn from it.
    """
    found = list(strict_spans(text))
    starts, ends = _merged((start, end) for _, start, end, valid in found if valid)
    for kind, pattern in _LOOSE.items():
        # What a valid strict span covers in part needs no second report.
        for m in pattern.finditer(text):
            before = bisect_left(starts, m.end())
            if not before or ends[before - 1] <= m.start():
                prose = kind == "email" and not written_as_address(m.group(), text[max(0, m.start() - 40) : m.start()])
                found.append((kind, m.start(), m.end(), False if prose else None))
    return [(*span, features(text, *span[:3])) for span in found]


def example_spans(repeats: int = 12) -> list[tuple[str, bool, list[float], bool]]:
    """``kind, label, features, testing`` of numbers and addresses in made-up sentences; every fifth phrase is for testing only."""
    rng = random.Random(12)
    cases = (
        ("phone", True, _PHONES, _PHONE_PHRASES), ("phone", False, _PHONES + _FIGURES * 2, _FIGURE_PHRASES), ("phone", False, _FIGURES, ("{}", "It says {} here", "We saw {}")),
        ("ip", True, _HOSTS, _HOST_PHRASES), ("ip", False, _PAIRS, _PAIR_PHRASES),
        ("email", True, _ADDRESSES, _ADDRESS_PHRASES), ("email", False, _PROSE, _PROSE_PHRASES),
    )
    found = []
    for kind, label, shapes, phrases in cases:
        digits = "0123456789abcdef" if kind == "ip" else "0123456789"
        for place, phrase in enumerate(phrases):
            for shape in shapes * repeats:
                lead = rng.choice(("", "", "Thank you. ", "It was late, and they left. ", "In 2019 we met. "))
                number = re.sub("#", lambda _: rng.choice(digits) * (1 if shape in _PAIRS or kind != "ip" else rng.randint(1, 4)), shape)
                before, after = phrase.split("{}")
                text = lead + before + number + after + rng.choice(("", ".", ", please", " and more"))
                start = len(lead + before)
                found.append((kind, label, features(text, kind, start, start + len(number)), place % 5 == 4))
    return found


def propose(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``place, row, spans`` per text: its number, other columns and candidate spans."""
    span = "array<struct<kind:string,start:int,end:int,valid:boolean,features:array<double>>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("valid", pa.bool_()), ("features", pa.list_(pa.float64()))]))
    names = ("kind", "start", "end", "valid", "features")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(names, s)) for s in candidates(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["place"], batch["row"], pa.array(spans, arrow)], names=["place", "row", "spans"])

    row = F.col("row")
    kept = F.struct(*[row[c].alias(c) for c in docs.columns if c != text_col])
    rows = packed(docs).select(F.monotonically_increasing_id().alias("place"), kept.alias("row"), text_of(row[text_col]).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    return stored(rows.mapInArrow(find, f"place long, row {row_type}, spans {span}"), "personal-data")


def _threshold(tested: list[tuple[float, float, float]], precision: float) -> float:
    """A score from which ``(score, label, weight)`` spans are this precise, half-way to the next score below; at least 0.5."""
    tested = sorted(tested, reverse=True)
    threshold, right, total = 2.0, 0.0, 0.0
    for place, (score, label, weight) in enumerate(tested, 1):
        right += label * weight
        total += weight
        below = tested[place][0] if place < len(tested) else 0.0
        if right >= precision * total and below < score:
            threshold = (score + below) / 2
    return max(threshold, 0.5)


def examples(spans: DataFrame) -> DataFrame:
    """``kind, label, features, testing, weight``: all e-mail spans of the texts, and made-up numbers and addresses.

    The features of an e-mail span are yes or no, but for the share of digits around it, so a few thousand different
    ones cover any number of texts.  Equal spans are one row, which weighs as much as there are of them.
    """
    known = spans.where("valid IS NOT NULL AND kind = 'email'").withColumn("label", F.col("valid").cast("double"))
    testing = F.pmod(F.xxhash64("place", "start", "kind"), F.lit(1_000_000)) >= 800_000
    counted = known.groupBy("kind", "label", "features", testing.alias("testing")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    made_up = [(kind, float(label), values, testing, 1.0) for kind, label, values, testing in example_spans()]
    made_up = spans.sparkSession.createDataFrame(made_up, "kind string, label double, features array<double>, testing boolean, weight double")
    counted = stored(counted, "counted-spans")
    total = counted.agg(F.sum("weight")).first()[0] or 0.0
    return counted.withColumn("weight", F.col("weight") * min(1.0, REAL_WEIGHT / max(total, 1.0))).unionByName(made_up)


def fit(spans: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Trees fitted on e-mail spans (``kind``, ``valid``, ``features``) and made-up numbers, and for each kind the score from which they are this precise.

    Every span counts: a fifth of them, and of the made-up phrases, sets the thresholds, and the trees learn from the rest.
    A kind that is not among these has the threshold of all kinds together.
    """
    known = stored(examples(spans), "span-examples")
    fitting = known.where("NOT testing").select("label", array_to_vector("features").alias("features"), "weight")
    model = GBTClassifier(maxIter=20, maxDepth=4, seed=1, weightCol="weight").fit(fitting)
    # Few spans differ, so the driver can sort them.
    tested = _scored(known.where("testing"), model).groupBy("kind", "score", "label").agg(F.sum("weight").alias("weight")).collect()
    of_kind = {kind: [(r["score"], r["label"], r["weight"]) for r in tested if r["kind"] == kind] for kind in KINDS}
    every = [pair for pairs in of_kind.values() for pair in pairs]
    return model, {kind: _threshold(pairs or every, precision) for kind, pairs in of_kind.items()}


def _scored(spans: DataFrame, model: GBTClassificationModel) -> DataFrame:
    vectors = spans.withColumn("features", array_to_vector("features"))
    return model.transform(vectors).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row, spans`` per text: its other columns, and the spans to redact.

    A span has ``kind_order, start, end, kind, base``, sorted in this order.
    Positions count code points, and ``end`` is exclusive.  NULL and empty
    texts have no spans.
    """
    found = propose(docs, text_col)
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))

    def as_span(base: bool) -> Column:
        return F.struct(order.alias("kind_order"), "start", "end", "kind", F.lit(base).alias("base"))

    spans = found.select("place", F.explode("spans").alias("s")).select("place", "s.*")
    chosen = spans.where("valid").select("place", as_span(True).alias("span"))
    model, thresholds = fit(spans)
    least = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(score)) for kind, score in thresholds.items()])
    # What fails its format's own check is no personal data, whatever stands around it.
    judged = _scored(spans.where("valid IS NULL"), model).where(F.col("score") >= least)
    chosen = chosen.unionByName(judged.select("place", as_span(False).alias("span")))
    chosen = chosen.groupBy("place").agg(F.array_sort(F.collect_list("span")).alias("chosen"))
    none = F.array().cast(chosen.schema["chosen"].dataType)
    return found.drop("spans").join(chosen, "place", "left").select("row", F.coalesce("chosen", none).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document.

    One row per document: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base_sha256`` of the spans in strict formats, and ``spans``, all spans as
    ``kind:start:end``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_personal_data(docs).select(
        "row.doc_id", *[count(kind) for kind in KINDS], F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans")
    )
