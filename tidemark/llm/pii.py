r"""Personal data in text, found by patterns, checksums and context.

Patterns propose spans: e-mail addresses, IP addresses, payment cards, phone
numbers and bank accounts. Validators confirm them: the range of address parts,
the number of digits, Luhn for cards and mod-97 for accounts. The score grows
with a confirmed checksum and with words near the span that name its kind.

Cards and phone numbers are proposed twice. The wide pattern takes any run of
digits and separators, so a phone number followed by a card is one run that no
validator accepts; the narrow one then finds both parts in their usual forms.
Phone numbers and accounts end where the length that their country gives them
is reached, so digits and capitals that follow don't join them.

Phone numbers in national form look like any other number, so their score
reaches the threshold only where a word before them speaks of a phone.

Everything is built from SQL functions. Possessive quantifiers keep the
patterns linear on long runs and free of recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
WIDE = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"[0-9](?:[ -]?[0-9]){15,}+", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
#: Calling codes by the number of digits that follow them.
PHONE_DIGITS = {
    "8": "45|47|65|216|356|357|371|50[2-6]|852|853|965|968|973|974",
    "9": "27|31|33|34|40|41|48|51|56|61|94|212|233|254|351|380|420|421|966",
    "10": "1|7|30|44|52|57|58|90|91|98",
    "8,9": "32|36|66|213|886|971|972",
    "7,9": "46|353",
    "9,10": "81|84",
    "10,11": "54|55|86",
    "7,11": "39|43|49",
}
#: Countries by the length of their account numbers.
ACCOUNT_LENGTH = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_PHONE = (r"\+(?:[0-9]{1,3}+ ?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}|"
          + "|".join(rf"(?:{codes})(?: ?\(0\))?(?:[ .()-]{{0,2}}[0-9]){{{n}}}" for n, codes in PHONE_DIGITS.items())
          + rf"|(?!{'|'.join(PHONE_DIGITS.values())})[0-9](?:[ .()-]{{0,2}}[0-9]){{7,12}})(?![0-9])")
_ACCOUNT = "|".join(f"(?:{codes})(?: ?[A-Z0-9]){{{n - 2}}}" for n, codes in ACCOUNT_LENGTH.items())
NARROW = {
    # Phone numbers are matched too, so that no card starts inside one; they have too few digits to be valid.
    "card": (rf"{_PHONE}|(?<![0-9])(?:[0-9]{{16,19}}+|[0-9]{{4}}([ -])[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}})(?![0-9])",
             None),
    "phone": (_PHONE, "+"),
    "iban": (rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", None),
}
#: Phone numbers without a calling code: with an area code in brackets or after 0, or in groups of 3, 3 and 4.
NATIONAL_PHONE = (r"(?<![0-9A-Za-z+.,:/-])(?:\([0-9]{2,5}\)[ -]?[0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}"
                  r"|0[0-9]{1,4}[ /-]?[0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}|0[1-9](?:[ .-][0-9]{2}){4}"
                  r"|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4})(?![0-9]|[.,:/-][0-9])")
#: Words that name a kind, in the languages of the corpus.
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": r"\bip\b|address|server|host|adresse|direcci",
    "card": "card|visa|master|credit|karte|tarjeta|carte",
    "phone": r"phone|t[eé]l[eé]fon|\bt[eé]l\b|\bcall\b|\bfax\b|\bmobile?\b|\banruf|\bll[aá]m",
    "iban": "iban|account|bank|konto|cuenta|compte",
}
#: What a match scores by itself, by the pattern that finds it.
WIDE_SCORE, NARROW_SCORE, NATIONAL_SCORE = 0.6, 0.5, 0.3
LEAST_SCORE = 0.5
_NEAR = 40
_SPAN = "struct<start:int,end:int,score:double>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    positions = F.sequence(F.lit(0), F.char_length(digits) - 1)
    return F.aggregate(positions, F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number without blanks passes the mod-97 checksum."""
    moved = F.concat(F.substring(account, F.lit(5), F.char_length(account)), F.substring(account, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substring(moved, at, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.char_length(moved)), F.lit(0), add) == 1


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: p.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "iban":
        return mod97_valid(F.replace(match, F.lit(" "), F.lit("")))
    digits = _digits(match)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.when(F.char_length(digits).between(16, 19), luhn_valid(digits)).otherwise(F.lit(False))


def _spans(kind: str, pattern: str, needs: str | None, score: float) -> Column:
    """Valid matches of one pattern in ``text``, in order, with their scores."""
    text = F.col("text")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # A match starts after all text between matches and all matches before it.
    pairs = F.arrays_zip(matches.alias("match"), F.transform(
        F.split(text, pattern, -1), F.char_length).alias("gap"))
    state = "struct<at:int,spans:array<struct<start:int,end:int,match:string>>>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.char_length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.when(pair["match"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))).cast(state)

    located = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state),
                          step, lambda done: done["spans"])
    checked = 0.3 if kind in ("card", "iban", "ip") else 0.1
    before = lambda s: F.lower(F.substring(text, F.greatest(s["start"] - _NEAR, F.lit(0)) + 1,
                                           F.least(s["start"], F.lit(_NEAR))))
    scored = F.transform(F.filter(located, lambda s: _valid(kind, s["match"])), lambda s: F.struct(
        s["start"], s["end"], (F.lit(score + checked)
                               + F.when(before(s).rlike(CONTEXT[kind]), 0.2).otherwise(0.0)).alias("score")))
    found = text.rlike(pattern) if needs is None else text.contains(needs) & text.rlike(pattern)
    return F.when(found, scored.cast(f"array<{_SPAN}>")).otherwise(F.array().cast(f"array<{_SPAN}>"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for each kind, an array column of spans (``start, end, score``).

    Columns named after a kind hold what its wide pattern finds, leftmost and
    without overlap; those ending in ``_more`` what only the others find.
    Offsets are code points, the end exclusive. Spans under ``LEAST_SCORE``
    are left out. Null text counts as empty; each row of ``docs`` (``doc_id,
    text``) gives a row.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id", *[_spans(k, *WIDE[k], WIDE_SCORE).alias(k) for k in WIDE],
        *[_spans(k, *NARROW[k], NARROW_SCORE).alias(f"{k}_more") for k in NARROW],
        _spans("phone", NATIONAL_PHONE, None, NATIONAL_SCORE).alias("national"))

    def more(found: str, known: list[str]) -> Column:
        """Spans with a sufficient score that overlap none of the ``known`` columns."""
        spans = F.filter(found, lambda s: s["score"] >= LEAST_SCORE)
        for column in known:
            spans = F.filter(spans, lambda s: ~F.exists(
                column, lambda w: (w["start"] < s["end"]) & (s["start"] < w["end"])))
        return spans
    others = {k: more(f"{k}_more", [k] if k in WIDE else []) for k in NARROW}
    others["phone"] = F.concat(others["phone"], more("national", [*WIDE, *[f"{k}_more" for k in NARROW]]))
    return rows.select("doc_id", *WIDE, *[others[k].alias(f"{k}_more") for k in NARROW])


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"),
                                                    s["end"].cast("string")))


def span_report(docs: DataFrame) -> DataFrame:
    """Counts and offsets of personal data: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    Counts and ``base_sha256`` cover the wide patterns, ``spans`` all.
    Spans read ``kind:start:end``, sorted by kind, then start, joined by commas.
    """
    def every(kind: str) -> Column:
        columns = [F.col(c) for c in (kind if kind in WIDE else None, f"{kind}_more" if kind in NARROW else None) if c]
        return F.array_sort(F.concat(*columns)) if len(columns) > 1 else columns[0]

    found = personal_data(docs)
    base = F.array_join(F.concat(*[_listed(k, F.col(k)) for k in WIDE]), ",")
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in WIDE],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(*[_listed(k, every(k)) for k in KINDS]), ",").alias("spans"))
