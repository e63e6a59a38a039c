"""Replace personal numbers and dates by pseudonyms of the same format.

A value that passes its check is permuted within its format by a keyed
Feistel network: two halves are shifted in turn by a keyed hash of the other.
A card number stays a valid card number, an address a valid address, a date a
valid date. Equal values get equal pseudonyms in all documents, different
values different ones, and whoever has the key can undo the permutation.

* card numbers: 13 to 19 digits with a valid check digit (Luhn), also next to
  other numbers such as an expiry date or a security code;
* telephone numbers with a country code, which stays, or as (NNN) NNN-NNNN or NNN-NNN-NNNN without one;
* IPv4 addresses;
* dates in figures (1800 to 2199), year first or last, alone or in an ISO
  timestamp; the day comes before the month unless only the reverse is a date;
* mailbox names of e-mail addresses, whose letters (case ignored) and digits
  are shifted in place;
* long hexadecimal secrets are no numbers of bounded length; the digits of a
  keyed hash take their place.

Numbers that fail their check stay as they are. Only built-in column functions
are used. Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)"
_YEAR, _DAY = r"(?:1[89]|2[01])\d\d", r"(?:[012]?\d|3[01])"
_YEAR_FIRST = "|".join(rf"{_YEAR}{sep}[01]\d{sep}[0-3]\d" for sep in ("-", "/", r"\."))
_YEAR_LAST = "|".join(rf"{_DAY}{sep}{_DAY}{sep}{_YEAR}" for sep in ("-", "/", r"\."))
DATE = rf"(?<![\w/-])(?<!\d\.)(?:{_YEAR_FIRST}|{_YEAR_LAST})(?:(?![\w/-]|\.\d)|(?=T\d\d))"
_NATIONAL = (
    r"\(?\d{1,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}",
    r"\(?\d{1,4}\)?[ .-]?\d{2,3}(?:[ .-]\d\d){2,3}",
    r"\d{4}[ .-]\d{4}",
)
PHONE = rf"\+\d{{1,3}}[ .-]?(?:\(0\)[ .-]?)?(?:{'|'.join(_NATIONAL)})(?!\w)"
LOCAL_PHONE = r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w]|[.-]\d)"
#: Neighbouring numbers, any of which may make up a card number; other values end them.
CARD = rf"(?<!\w)(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{EMAIL}|{ADDRESS}|{DATE})\d++(?!\w))*+"
#: Card numbers as the large issuers give them out. They go before other digits that happen to be valid.
_ISSUED = r"^(?:4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]|2[2-7]|35|6\d)\d{14}|3[47]\d{13}|3[0689]\d{12})$"
SECRET = r"(?<!\w)(?=[0-9a-fA-F]*\d)(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{16,}(?!\w)"
ANY = "|".join((EMAIL, ADDRESS, DATE, PHONE, LOCAL_PHONE, CARD, SECRET))

#: Days of 400 years as a product, so that any two halves name a date.
_DAY_HALVES = (189, 773)
_FIRST_DAY = "DATE'1800-01-01'"


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """(left, right) permuted among all pairs below the two sizes."""
    shift = lambda half, turn, size: F.conv(F.substring(_keyed(key, turn, half, size), 1, 15), 16, 10).cast("long") % size

    def turn(halves: Column, number: Column) -> Column:
        moved = (halves.left + shift(halves.right, number, left_size)) % left_size
        return F.struct(moved.alias("left"), ((halves.right + shift(moved, number, right_size)) % right_size).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    first = F.floor(F.length(digits) / 2).cast("int")
    second = F.length(digits) - first
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    halves = feistel(F.substr(digits, F.lit(1), first), F.substr(digits, first + 1), size(first), size(second), key)
    return F.transform(F.array(halves), lambda h: F.concat(F.lpad(h.left.cast("string"), first, "0"), F.lpad(h.right.cast("string"), second, "0")))[0]


def permuted_name(name: Column, key: str) -> Column:
    """Another lower-case name with letters, digits and other characters in the same places."""

    def shifted(half: Column, by: Column) -> Column:
        def char(c: Column, i: Column) -> Column:
            shift = F.conv(F.substr(by, i % 30 * 2 + 1, F.lit(4)), 16, 10).cast("int")
            other = lambda chars: F.substr(F.lit(chars), (F.instr(F.lit(chars), c) - 1 + shift) % len(chars) + 1, F.lit(1))
            return F.when(c.rlike("[a-z]"), other("abcdefghijklmnopqrstuvwxyz")).when(c.rlike("[0-9]"), other("0123456789")).otherwise(c)

        return F.array_join(F.transform(F.split(half, ""), char), "")

    def turn(halves: Column, number: Column) -> Column:
        moved = shifted(halves.left, _keyed(key, number, halves.right))
        return F.struct(moved.alias("left"), shifted(halves.right, _keyed(key, number, moved)).alias("right"))

    first = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substr(F.lower(name), F.lit(1), first).alias("left"), F.substr(F.lower(name), first + 1).alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda halves: F.concat(halves.left, halves.right))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _in_format(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced in order."""
    chars = F.transform(
        F.sequence(F.lit(1), F.length(pattern)),
        lambda i: F.when(F.substr(pattern, i, F.lit(1)).rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(pattern, F.lit(1), i))), F.lit(1)))
        .otherwise(F.substr(pattern, i, F.lit(1))),
    )
    return F.array_join(chars, "")


def _check_digit(payload: Column) -> Column:
    """The digit that completes a card number."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digits = F.transform(F.split(F.reverse(payload), ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return ((10 - F.aggregate(digits, F.lit(0), lambda a, d: a + d) % 10) % 10).cast("string")


def _is_card(digits: Column) -> Column:
    return F.substr(digits, F.length(digits)) == _check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1))


def _card(value: Column, key: str) -> Column:
    """One card number, permuted."""
    permuted = permuted_digits(F.substr(_digits(value), F.lit(1), F.length(_digits(value)) - 1), key)
    return _in_format(value, F.transform(F.array(permuted), lambda p: F.concat(p, _check_digit(p)))[0])


def _cards(value: Column, key: str) -> Column:
    """Neighbouring numbers in which each run of whole numbers that is a valid card number is permuted."""
    joined = lambda parts, begin, count: F.array_join(F.slice(parts, begin, count), "")

    def found(parts: Column, begin: Column) -> Column:
        """The best card number that begins with this part: (issued, count of parts)."""
        runs = F.transform(F.sequence(F.lit(1), F.least(F.lit(19), F.size(parts) - begin + 1)), lambda n: F.struct(n.alias("n"), _digits(joined(parts, begin, n)).alias("digits")))
        valid = F.filter(runs, lambda r: F.when(F.length(r.digits).between(13, 19), _is_card(r.digits)).otherwise(False))
        ranked = F.transform(valid, lambda r: F.struct(r.digits.rlike(_ISSUED).alias("issued"), (-F.abs(F.length(r.digits) - 16)).alias("usual"), r.n.alias("n")))
        return F.array_max(ranked)

    def replaced(parts: Column) -> Column:
        return F.transform(F.array(F.transform(parts, lambda _, i: found(parts, i + 1))), lambda cards: _with_cards(parts, cards))[0]

    def _with_cards(parts: Column, cards: Column) -> Column:
        def step(state: Column, begin: Column) -> Column:
            card = F.get(cards, begin - 1)
            later = F.exists(F.slice(cards, begin + 1, F.coalesce(card.n, F.lit(1)) - 1), lambda c: F.coalesce(c.issued, F.lit(False)))
            taken = card.isNotNull() & (begin >= state.next) & (card.issued | ~later)
            pick = F.struct(begin.alias("begin"), card.n.alias("n"))
            return F.when(taken, F.struct((begin + card.n).alias("next"), F.concat(state.picks, F.array(pick)).alias("picks"))).otherwise(state)

        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<begin:int,n:int>>").alias("picks"))
        picks = F.aggregate(F.sequence(F.lit(1), F.size(parts)), start, step, lambda state: state.picks)
        return F.transform(F.array(picks), lambda p: F.when(F.size(p) == 0, value).otherwise(_rebuilt(parts, p)))[0]

    def _rebuilt(parts: Column, picks: Column) -> Column:
        def piece(pick: Column, i: Column) -> Column:
            after = pick.begin + pick.n
            until = F.coalesce(F.get(picks, i + 1).begin, F.size(parts) + 1)
            return F.concat(_card(joined(parts, pick.begin, pick.n), key), joined(parts, after, until - after))

        return F.concat(joined(parts, F.lit(1), picks[0].begin - 1), F.array_join(F.transform(picks, piece), ""))

    return F.transform(F.array(F.split(value, r"(?<=[ -])")), replaced)[0]


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+\d", 0)
    rest = F.substr(value, F.length(country) + 1)
    return F.concat(country, _in_format(rest, permuted_digits(_digits(rest), key)))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    halves = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key)
    parts = lambda h: F.concat_ws(".", *(x.cast("string") for half in (h.left, h.right) for x in (F.floor(half / 256), half % 256)))
    return F.transform(F.array(halves), parts)[0]


def _other_day(day: Column, key: str) -> Column:
    days = F.date_diff(day, F.expr(_FIRST_DAY))
    left, right = _DAY_HALVES
    halves = feistel(F.floor(days / right), days % right, F.lit(left), F.lit(right), key)
    return F.transform(F.array(halves), lambda h: F.date_add(F.expr(_FIRST_DAY), (h.left * right + h.right).cast("int")))[0]


def _date(value: Column, key: str) -> Column:
    parts = F.split(value, "[/.-]")
    year_first, month_first = F.length(parts[0]) == 4, (F.length(parts[0]) < 4) & (parts[1].cast("int") > 12)
    ordered = F.when(year_first, value).when(month_first, F.concat_ws("-", parts[2], parts[0], parts[1])).otherwise(F.concat_ws("-", parts[2], parts[1], parts[0]))
    day = F.to_date(F.try_to_timestamp(F.translate(ordered, "/.", "--"), F.lit("yyyy-M-d")))
    # A date with its month first must stay one that cannot be read the other way round.
    late = F.aggregate(F.sequence(F.lit(1), F.lit(60)), _other_day(day, key), lambda d, _: F.when(F.dayofmonth(d) > 12, d).otherwise(_other_day(d, key)))
    separator = F.regexp_extract(value, "[/.-]", 0)

    def written(new: Column) -> Column:
        year, month, date = (F.date_format(new, part) for part in ("yyyy", "MM", "dd"))
        last = F.when(month_first, F.concat_ws("-", month, date, year)).otherwise(F.concat_ws("-", date, month, year))
        short = F.least(F.length(parts[0]), F.length(parts[1])) == 1
        text = F.when(year_first, F.concat_ws("-", year, month, date)).when(short, F.regexp_replace(last, r"\b0", "")).otherwise(last)
        return F.replace(text, F.lit("-"), separator)

    named = F.transform(F.array(F.when(month_first, late).otherwise(_other_day(day, key))), written)[0]
    return F.when(day.isNull(), value).otherwise(named)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` matches, or the value itself if it fails its check."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name = F.substring_index(value, "@", 1)
    secret = F.repeat(_keyed(key, value), F.ceil(F.length(value) / 64).cast("int"))
    return (
        F.when(value.contains("@"), F.concat(permuted_name(name, key), F.substr(value, F.length(name) + 1)))
        .when(value.startswith("+") | whole(LOCAL_PHONE), _phone(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(CARD), _cards(value, key))
        .otherwise(F.substr(secret, F.lit(1), F.length(value)))
    )


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, n_replaced) for every row of ``docs`` (doc_id, text)."""
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(1)).alias("values"))
    # Held in a column of its own, so that the pseudonyms are made once.
    named = found.withColumn("names", F.transform("values", lambda v: pseudonym(v, key)))
    between = F.split("text", ANY, -1)
    parts = F.zip_with(between, F.col("names"), lambda text, name: F.concat(text, F.coalesce(name, F.lit(""))))
    changed = F.aggregate(F.zip_with("values", "names", lambda v, n: (v != n).cast("int")), F.lit(0), lambda a, x: a + x)
    return named.select(
        "doc_id",
        F.when(F.size("values") > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text"),
        F.coalesce(changed, F.lit(0)).alias("n_replaced"),
    )
