"""Personal data and secrets in texts, found by patterns and by weak supervision.

Four kinds have exact patterns: email, ip, card and phone. The others have none, so patterns
only name candidates: long words that mix letters and digits (secret), other values given to a
credential word (password), capitalised words after a first name or a form of address (name), and
street lines (address). Voters look at each candidate's form, at word lists and at the words before
it. Expectation-maximisation estimates for each kind how reliable its voters are without any
labels, and a naive Bayes classifier over the votes decides which candidates are private.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import materialize, work_dir

_MAIL = "[A-Za-z0-9._%+-]"
_KEY = r"(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+={0,2}+"
_CREDENTIAL = r"(?i:password|passwd|passphrase|pwd|secret|token|api.?key|access.?key|credentials?)(?:[_-][A-Za-z0-9_-]{0,20})?"
#: Common first names of the languages that the lists cover: English, German, French and Spanish.
FIRST_NAMES = """Adam Alan Alejandro Alexander Alice Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antoine Antonio
    Barbara Benjamin Bernd Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chloé Christian Christine Christopher
    Claire Claudia Daniel David Deborah Diego Dieter Donald Donna Edward Elena Elizabeth Emily Emma Eric Eva Fernando Francisco
    François Frank Gabriel George Hannah Hans Heinz Helen Helga Henry Inés Isabel Jack Jacques James Jane Jason Javier Jean
    Jeffrey Jennifer Jessica Joan John Jonathan Jorge José Joseph Joshua Juan Julia Julie Jürgen Karen Karin Karl Katharina
    Kenneth Kevin Klaus Laura Léa Linda Lisa Louis Lucas Lucía Luis Manfred Manuel Margaret María Maria Marie Mark Martin Mary
    Matthew Melissa Michael Michel Michelle Miguel Monika Nancy Nathalie Nicolas Nicole Olivia Pablo Patricia Paul Pedro Peter
    Petra Philippe Pierre Rachel Rafael Rebecca Renate Richard Robert Ronald Rosa Ruth Ryan Sabine Samuel Sandra Sarah Scott
    Sofía Sophie Stefan Stephanie Stephen Steven Susan Susanne Thomas Timothy Ursula Uwe Werner William Wolfgang""".split()
_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Madame|Monsieur|Sr|Sra|Señora?)\.?"
_NAMED = r"(?:[Nn]ame(?: is|:)|[Dd]ear|[Ss]igned(?: by|,|:)|[Cc]ontact:?|I am|je m'appelle|ich heiße|me llamo)"
_CAPITAL = r"\p{Lu}[\p{L}'’-]++"
_PARTICLES = "(?:(?:van|von|der|de|del|di|la|le) ){0,2}"
_STREET = "(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Way|Court|Ct|Square|Sq|Place|Pl|Terrace|Close|Crescent|Highway|Hwy)"
_RUE = "(?:[Rr]ue|[Aa]venue|[Bb]oulevard|[Pp]lace|[Cc]hemin|[Qq]uai|[Aa]llée|[Ii]mpasse)"
_CALLE = "(?:Calle|Avenida|Avda\\.|Plaza|Paseo|Camino)"
_OF = "(?:(?:de|du|des|la|las|los|del|el|le|les) |[dl]['’]){0,2}"
_TOWN = rf"(?:,? (?:[A-Z]-)?[0-9]{{5}} {_CAPITAL}|(?:, {_CAPITAL}(?: {_CAPITAL})?){{1,2}},?(?: [A-Z]{{2}})? (?:[0-9]{{5}}(?:-[0-9]{{4}})?|[A-Z]{{1,2}}[0-9][0-9A-Z]? [0-9][A-Z]{{2}})(?![0-9A-Za-z]))"
#: Patterns by kind. They never backtrack, and a search starts only where a run of characters does.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": rf"(?<![A-Za-z0-9_/+-]){_KEY}",
    "password": rf"(?<=[=:][\s\"']{{0,4}})(?![\s\"'=:])(?<={_CREDENTIAL}[\"']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}[\"']?)"
                r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|\S+?(?=[.,;]?(?:\s|\z)))",
    "name": rf"(?<![\p{{L}}0-9_])(?=\p{{Lu}})(?:(?:{'|'.join(FIRST_NAMES)})(?=[ -]{_PARTICLES}\p{{Lu}})|(?<=(?:{_TITLE}|{_NAMED}) ){_CAPITAL})"
            rf"(?:-{_CAPITAL})?(?: (?:\p{{Lu}}\.|{_PARTICLES}{_CAPITAL})){{0,3}}",
    "address": rf"(?<![\p{{L}}0-9_])(?:[0-9]{{1,5}}[A-Za-z]?,? (?!The |This |A )(?:(?:{_CAPITAL}|[0-9]{{1,3}}(?:st|nd|rd|th)|[NSEW]\.?) ){{1,3}}?{_STREET}(?!\p{{L}})\.?"
               rf"|[0-9]{{1,4}}(?: bis| ter)?,? {_RUE} {_OF}{_CAPITAL}(?: {_CAPITAL})?"
               rf"|{_CALLE} {_OF}{_CAPITAL}(?: {_OF}{_CAPITAL}){{0,2}},? [0-9]{{1,4}}"
               rf"|(?=\p{{Lu}})[\p{{L}}-]{{1,40}}(?:[Ss]traße|[Ss]trasse|[Ss]tr\.|weg|platz|gasse|allee) [0-9]{{1,4}}[a-z]?(?![\p{{L}}0-9])"
               rf"|(?<=(?:[Aa]ddress|[Aa]dresse|[Aa]nschrift|[Dd]irección): ?)[0-9]{{1,5}}[A-Za-z]? {_CAPITAL}(?: {_CAPITAL}){{0,3}}){_TOWN}?",
}
#: A text without this character has no match, which saves the search.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Published formats of access keys, and words that name credentials.
KEY_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"
KEY_WORDS = r"(?i)(password|passwd|secret|token|api.?key|access.?key|credential|akia)"
EXACT_KINDS = ["email", "ip", "card", "phone"]
#: Values that stand for a password or say that there is none, and capitalised words that end no person's name.
PLACEHOLDERS = (r"(?i)^\W*(|[0-9]{1,5}|none|null|nil|true|false|yes|no|required|optional|invalid|expired|missing|unknown|empty|your|the|an?|is|this|"
                r"that|it|to|for|string|str|text|value|example|changeme|x+|enter|please|see|must|not|and|or|if|when|[$%][({].*|<.*>)\W*$")
NO_SURNAMES = rf" ({_STREET}|Station|Garden|Gardens|Park|University|College|School|Hospital|Church|Museum|Bridge|Airport|Island|River|Lake|Day|License|Foundation|Inc|Ltd|GmbH)$"
#: Kinds without exact patterns, in order of rank, with their voters.
VOTERS = {
    "secret": ["format", "words", "context", "shape"],
    "password": ["mixed", "assigned", "long", "no placeholder"],
    "name": ["first name", "context", "title", "shape"],
    "address": ["street", "number", "context", "town"],
}
#: Words without any vote that are counted for each candidate. Without them, a kind whose candidates are all private is split in two.
ORDINARY_WORDS = 10
SPAN = "struct<start: int, rank: int, end: int, kind: string, votes: array<int>>"


def _hits(text: str, kind: str) -> Column:
    """All matches of a kind as ``(start, end, value, lead)``, ``lead`` being the 24 characters before."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    if kind in NEEDED:
        found = F.when(F.contains(text, F.lit(NEEDED[kind])), found).otherwise(F.array().cast("array<string>"))
    pairs = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), found.alias("value"))
    empty = F.array().cast("array<struct<start: int, end: int, value: string, lead: string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(24)).alias("lead"))
        return F.when(pair["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found")))

    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s["found"])
    return F.when(F.size(found) > 0, walked).otherwise(empty)


def _luhn(digits: Column) -> Column:
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int") * (1 + k % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match passes its kind's further conditions."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def base_spans(text: str) -> Column:
    """Spans of the four kinds with exact patterns, in order of start, then kind."""
    def spans(rank: int, kind: str) -> Column:
        return F.transform(F.filter(_hits(text, kind), lambda x: _holds(kind, x["value"])), lambda x: F.struct(
            x["start"], F.lit(rank).alias("rank"), x["end"], F.lit(kind).alias("kind"),
            F.array().cast("array<int>").alias("votes"))).cast(f"array<{SPAN}>")

    return F.array_sort(F.concat(*(spans(rank, kind) for rank, kind in enumerate(EXACT_KINDS))))


def _votes(kind: str, value: Column, lead: Column) -> list[Column]:
    if kind == "secret":
        return [value.rlike(KEY_FORMATS), F.concat(lead, value).rlike(KEY_WORDS), lead.rlike(r"[=:]\s*[\"']?$"),
                F.length(F.regexp_replace(value, "[^0-9]", "")) * 5 >= F.length(value)]
    if kind == "password":
        return [value.rlike("[A-Za-z]") & value.rlike("[^A-Za-z]"), lead.rlike(r"(=\s*[\"']?|[\"'])$"), F.length(value) >= 8,
                ~value.rlike(PLACEHOLDERS)]
    if kind == "name":
        titled = lead.rlike(rf"(?<!\p{{L}}){_TITLE} $")
        return [value.rlike(rf"^({'|'.join(FIRST_NAMES)})(?!\p{{L}})"), titled | lead.rlike(rf"{_NAMED} $"), titled,
                value.contains(" ") & ~value.rlike(NO_SURNAMES)]
    return [value.rlike(rf"(?i)(?<!\p{{L}})({_STREET}|{_RUE}|{_CALLE})(?!\p{{L}})|(straße|strasse|str\.|weg|platz|gasse|allee) "),
            value.rlike("[0-9]"), lead.rlike(r"(?i)(address|adresse|anschrift|dirección|live[sd]? (at|in)|ship to|wohn\p{L}*( in)?|habite( au)?|vivo en)\W*$"),
            value.rlike(f"{_TOWN}$")]


def candidate_spans(text: str, base: str, given: str) -> Column:
    """Possible private data outside the ``base`` spans, with the voters' votes and, for secrets, a length class.

    ``given`` holds the values given to credential words, in a column so that a text is searched for them once.

    A value given to a credential word is taken whole; it is a secret when it has a key's form, else a password.
    """
    def spans(hits: Column, kind: str) -> Column:
        def vote(x: Column) -> Column:
            size = F.least(F.length(x["value"]) / 10, F.lit(6)) if kind == "secret" else F.lit(0)
            return F.struct(x["start"], F.lit(len(EXACT_KINDS) + [*VOTERS].index(kind)).alias("rank"), x["end"], F.lit(kind).alias("kind"),
                            F.array(*(v.cast("int") for v in _votes(kind, x["value"], x["lead"])), size.cast("int")).alias("votes"))

        free = F.filter(hits, lambda x: ~F.exists(base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
        return F.transform(free, vote).cast(f"array<{SPAN}>")

    keys = F.filter(_hits(text, "secret"), lambda x: ~F.exists(given, lambda g: (g["start"] < x["end"]) & (x["start"] < g["end"])))
    return F.concat(spans(F.concat(keys, F.filter(given, lambda x: x["value"].rlike(f"^{_KEY}$"))), "secret"),
                    spans(F.filter(given, lambda x: ~x["value"].rlike(f"^{_KEY}$")), "password"),
                    spans(_hits(text, "name"), "name"), spans(_hits(text, "address"), "address"))


def fit_votes(counts: dict[tuple[int, ...], int], rounds: int = 50) -> set[tuple[int, ...]]:
    """The vote patterns of private data, from how often each pattern occurs.

    Expectation-maximisation on two classes with independent voters; the last entry of a
    pattern is the length class, which only the final classifier uses.
    """
    total, width = sum(counts.values()), max(map(len, counts), default=1) - 1
    belief = {x: 0.9 if sum(x[:-1]) * 2 >= len(x) - 1 else 0.1 for x in counts}

    def classify(entries: int) -> dict[tuple[int, ...], float]:
        mass = {c: sum(n * (belief[x] if c else 1 - belief[x]) for x, n in counts.items()) for c in (0, 1)}
        odds = {}
        for x in counts:
            odds[x] = log((mass[1] + 1) / (mass[0] + 1))
            for k in range(entries):
                same = {c: sum(n * (belief[y] if c else 1 - belief[y]) for y, n in counts.items() if y[k] == x[k]) for c in (0, 1)}
                odds[x] += log((same[1] + 0.5) / (mass[1] + 1)) - log((same[0] + 0.5) / (mass[0] + 1))
        return {x: 1 / (1 + exp(-max(-500.0, min(500.0, o)))) for x, o in odds.items()}

    for _ in range(rounds if total else 0):
        belief = classify(width)
    return {x for x, p in (classify(width + 1) if total else {}).items() if p >= 0.5 and sum(x[:-1]) >= 2}


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Each document whole as ``row``, with its exact spans and its candidates."""
    return (docs.select(F.struct("*").alias("row")).withColumn("whole_text", F.coalesce("row.text", F.lit("")))
            .withColumn("base_found", base_spans("whole_text")).withColumn("given", _hits("whole_text", "password"))
            .withColumn("candidates_found", candidate_spans("whole_text", "base_found", "given"))
            .select("row", "base_found", "candidates_found"))


def _all_spans(found: DataFrame) -> Column:
    """Base spans and accepted candidates; votes are learnt from all rows of ``found``."""
    rows = found.select(F.explode("candidates_found").alias("x")).groupBy("x.kind", "x.votes").count().collect()
    rules = {}
    for kind, voters in VOTERS.items():
        counts = {tuple(r["votes"]): r["count"] for r in rows if r["kind"] == kind}
        if counts:
            none = (0,) * (len(voters) + 1)
            counts[none] = counts.get(none, 0) + ORDINARY_WORDS * sum(counts.values())
        private = [F.array(*map(F.lit, x)) for x in sorted(fit_votes(counts))]
        if private:
            rules[kind] = F.array(*private)
    if not rules:
        return F.col("base_found")
    return F.array_sort(F.concat("base_found", F.filter("candidates_found", lambda x: reduce(
        or_, ((x["kind"] == kind) & F.array_contains(private, x["votes"]) for kind, private in rules.items())))))


def _listed(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_private_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts of each exact kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in characters, end exclusive, in order of start. The digest
    covers the exact kinds alone. Null and empty texts have no spans, other columns are
    ignored, and repeated rows are counted each.
    """
    found = materialize(_with_candidates(docs.select("doc_id", "text")).select("row.doc_id", "base_found", "candidates_found"),
                        work_dir(docs.sparkSession, "spans"))
    counts = [F.expr(f"size(filter(base_found, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in EXACT_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base_found"), 256).alias("base_sha256"),
                        _listed(_all_spans(found)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets, and ``n_chars``, if there, counted anew.

    Texts without spans stay as they are, null and empty ones too. Other columns are kept under any name,
    repeated rows are each redacted, and an empty table gives an empty one. Texts are searched once: what was
    found is written beside them before the votes are counted.
    """
    found = materialize(_with_candidates(docs), work_dir(docs.sparkSession, "found"))
    found = found.select("row", _all_spans(found).alias("spans"), F.coalesce("row.text", F.lit("")).alias("whole_text"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, x: Column) -> Column:
        gap = F.substring("whole_text", state["at"] + 1, x["start"] - state["at"])
        return F.when(x["start"] < state["at"], F.struct(F.greatest(state["at"], x["end"]).alias("at"), state["parts"].alias("parts"))).otherwise(
            F.struct(x["end"].alias("at"), F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))).alias("parts")))

    clean = F.aggregate("spans", start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring("whole_text", s["at"] + 1, F.length("whole_text"))))
    cleaned = found.withColumn("clean", F.when(F.size("spans") > 0, clean))
    row = F.col("row")
    new = {"text": F.coalesce("clean", row["text"]), "n_chars": F.coalesce(F.length("clean").cast("long"), row["n_chars"])}
    return cleaned.select(*(new[c].alias(c) if c in new else row[c].alias(c) for c in docs.columns))


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every row of ``documents``."""
    return find_private_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
