"""Personal data replaced by surrogates of the same type and format.

Detected are e-mail addresses, phone numbers, IPv4 addresses, payment card numbers, social
security numbers, access keys, assigned passwords and tokens, and names after a title; later
mentions of any part of such a name in the same text are replaced with it. A
surrogate depends on a secret key and the value alone, so a value is replaced alike in all
documents and mentions stay linked.

Numbers and addresses go through a keyed permutation of all values of their length, without
fixed points: different numbers stay different, and none stays as it is. Card numbers keep
their first digit and the validity of their check digit. Other surrogates are made from keyed
hashes. As these could meet, a check over all values of the corpus looks for different values
with one surrogate, and gives all but one of them another try, however many there are. Given names and surnames are
checked each on their own: a surname has one surrogate wherever it stands, and people who
share it keep different given names. Names match the title's gender and the script; after a title for
both, given names in -a and -я count as female.

Everything is built from Spark's own functions.

Odd rows: a null text stays null with 0 entities; empty texts and texts without personal data stay
as they are; repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name
from tallyspark.operators.joins import row_count_at_most
from tallyspark.session import stored

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MALE_TITLES = ("Mr", "Herr", "Señor", "Monsieur", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа")
OTHER_TITLES = ("Dr", "Prof", "Professor", "Доктор", "Профессор")
TITLE = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
#: One word of a name, which is no further title.
NAME_WORD = rf"(?!(?:{TITLE})(?!\p{{L}}))\p{{Lu}}[\p{{L}}'-]+"
#: International dialling codes: those of one and two digits; all others have three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What is looked for, the more specific first.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:(?<![A-Za-z])(?:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?)[^\s\"'\x01]{6,}",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "ip": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)",
    "phone": r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}(?!\d)|(?<![\d.])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\dA-Za-z])\d(?:[ -]?\d){12,18}(?![\dA-Za-z])",
    "name": rf"(?<!\p{{L}})(?:{TITLE})\.? {NAME_WORD}(?: {NAME_WORD}){{0,3}}",
}
#: What the kinds that begin with a letter begin with; e-mail addresses begin with any letter, digit or sign of ``EMAIL_START``.
WORD_STARTS = {"secret": "AaPpSsTt", "access_key": "A", "name": "".join(sorted({t[0] for t in TITLE.split("|")}))}
EMAIL_START = "A-Za-z0-9._%+-"
NUMBERS = ("ip", "phone", "ssn", "card")
#: Stands around each entity while a text is taken apart; where a text has it itself, it is doubled.
MARK = "\x01"
#: The letters that hexadecimal digits turn into: 16 consonants, then vowels.
SURNAME_LETTERS = {"latin": ("bcdfghjklmnprstv", "aeiouaeiouaeioua"), "cyrillic": ("бвгджзклмнпрстфх", "аеиоуаеиоуаеиоу" + "а")}
HEX = "0123456789abcdef"
#: Length of the made-up part of names: enough for billions of different ones.
SYLLABLES = 5
#: A secret grows by one character with each try after so many, as there may be more short ones than surrogates.
SAME_LENGTH_TRIES = 3
#: Up to so many mentions of values tried again are sent to all tasks; such values are short. More are joined to their texts.
MAX_BROADCAST_MENTIONS = 200_000


def syllables(code: Column, script: str) -> Column:
    """A made-up word from the first digits of a hash."""
    consonants, vowels = SURNAME_LETTERS[script]
    return F.concat(*[F.translate(F.substr(code, F.lit(i), F.lit(1)), HEX, consonants if i % 2 else vowels) for i in range(1, 2 * SYLLABLES + 1)])


class GivenNames:
    """Given names of one gender and script, too many to list: a common name lengthened by syllables."""

    def __init__(self, script: str, common: str):
        self.script, self.common = script, common.split()

    def __contains__(self, name: str) -> bool:
        consonants, vowels = SURNAME_LETTERS[self.script]
        return re.fullmatch(f"(?:{'|'.join(self.common)})(?:[{consonants}][{vowels}]){{{SYLLABLES}}}", name) is not None

    def pick(self, code: Column) -> Column:
        """The name for a hash; two hashes meet in all four kinds of names or in none."""
        number = F.conv(F.substr(code, F.lit(2 * SYLLABLES + 1), F.lit(1)), 16, 10).cast("int") + 1
        return F.concat(F.element_at(F.array(*map(F.lit, self.common)), number), syllables(code, self.script))


GIVEN_NAMES = {
    ("m", "latin"): GivenNames("latin", "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Max Noah Oscar Paul"),
    ("f", "latin"): GivenNames("latin", "Anna Berta Clara Diana Emma Flora Greta Helen Irene Julia Klara Laura Maria Nora Olga Paula"),
    ("m", "cyrillic"): GivenNames("cyrillic", "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Марк Никита Олег Павел Роман Семён"),
    ("f", "cyrillic"): GivenNames("cyrillic", "Анна Белла Вера Галина Дарья Ева Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса София"),
}


class Surrogates:
    """Column expressions for surrogates under one secret key.

    ``tries`` is a map from hashed values to how often they were tried again; others are missing, null or 0.
    """

    def __init__(self, key: str, tries: Column | None = None):
        draw = [int.from_bytes(hashlib.sha256(f"{key}/{i}".encode()).digest(), "big") for i in range(6)]
        self.key, self.tries = key, tries
        self.factor = draw[0] % 10**17 * 10 + (1, 3, 7, 9)[draw[0] % 4]
        self.inverse = pow(self.factor, -1, 10**18)
        self.offset, self.shift = draw[1] % 10**18, draw[2] % 10**17 * 10 + 1 + draw[2] % 9
        self.ip_factor = draw[3] % 2**30 * 2 + 1
        self.ip_inverse = pow(self.ip_factor, -1, 2**32)
        self.ip_offset, self.ip_shift = draw[4] % 2**32, 1 + draw[5] % (2**32 - 1)

    def hashed(self, value: Column) -> Column:
        """128 hexadecimal digits that depend on the key, the value and how often it was tried."""
        again = F.lit("") if self.tries is None else F.when(self.tries[value] > 0, self.tries[value].cast("string")).otherwise("")
        return F.sha2(F.concat(F.lit(f"{self.key}\x02"), value, F.lit("\x02"), again), 512)

    def digits(self, value: Column) -> Column:
        """Permutes the strings of up to 18 digits of each length: spread, reverse, shift, and back."""
        size = F.length(value)
        modulus = F.rpad(F.lit("1"), size + 1, "0").cast("decimal(19,0)")

        def step(x: Column, factor: int, offset: int) -> Column:
            spread = x.cast("decimal(18,0)") * F.lit(factor).cast("decimal(18,0)") + F.lit(offset).cast("decimal(18,0)")
            return F.lpad((spread % modulus).cast("decimal(18,0)").cast("string"), size, "0")

        shifted = step(F.reverse(step(value, self.factor, self.offset)), 1, self.shift)
        back = step(F.reverse(shifted), 1, 10**18 - self.offset)
        return step(back, self.inverse, 0)

    def address(self, value: Column) -> Column:
        """Permutes all IPv4 addresses in the same manner, halves swapped instead of digits reversed."""
        parts, mask = F.split(value, r"\."), 2**32 - 1
        number = sum((F.shiftleft(parts[i].cast("bigint"), 24 - 8 * i) for i in range(1, 4)), F.shiftleft(parts[0].cast("bigint"), 24))

        def swap(x: Column) -> Column:
            return F.shiftleft(x.bitwiseAND(65535), 16).bitwiseOR(F.shiftright(x, 16))

        def times(x: Column, factor: int) -> Column:  # in two halves, which stay below 2^63
            high = F.shiftleft((F.shiftright(x, 16) * F.lit(factor)).bitwiseAND(65535), 16)
            return (high + x.bitwiseAND(65535) * F.lit(factor)).bitwiseAND(mask)

        spread = (times(number, self.ip_factor) + F.lit(self.ip_offset)).bitwiseAND(mask)
        shifted = swap((swap(spread) + F.lit(self.ip_shift)).bitwiseAND(mask))
        out = times((shifted + F.lit(2**32 - self.ip_offset)).bitwiseAND(mask), self.ip_inverse)
        return F.concat_ws(".", *[F.shiftright(out, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])

    def refilled(self, value: Column, digits: Column) -> Column:
        """``value`` with its digits replaced by ``digits``, other characters in place."""
        gaps = F.split(value, r"\d", -1)
        return F.array_join(F.zip_with(gaps, F.split(digits, "(?<=.)(?=.)"), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")

    def phone(self, value: Column) -> Column:
        country = F.coalesce(F.nullif(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .-])", 0), F.lit("")), F.regexp_extract(value, COUNTRY_CODE, 0))
        rest = F.substr(value, F.length(country) + 1)
        return F.concat(country, self.refilled(rest, self.digits(F.regexp_replace(rest, r"\D", ""))))

    def card(self, value: Column) -> Column:
        old = F.regexp_replace(value, r"\D", "")
        body = F.concat(F.left(old, F.lit(1)), self.digits(F.substr(old, F.lit(2), F.length(old) - 2)))
        check = F.pmod(check_digit(body) + F.right(old, F.lit(1)).cast("int") - check_digit(F.left(old, F.length(old) - 1)), F.lit(10))
        return self.refilled(value, F.concat(body, check.cast("string")))

    def letters(self, value: Column, size: int, alphabet: str = "abcdefghijklmnop") -> Column:
        return F.translate(F.left(self.hashed(value), F.lit(size)), HEX, alphabet)

    def email(self, value: Column) -> Column:
        """Sixteen letters, a number if there was one, and a domain that goes with the old domain."""
        whole, number = F.lower(value), F.regexp_extract(value, r"\d+(?=@)", 0)
        domain = F.regexp_extract(whole, "@(.+)$", 1)
        tail = F.when(number != "", F.concat(F.lit("."), F.left(F.translate(F.right(self.hashed(whole), F.lit(8)), "abcdef", "012345"), F.least(F.length(number), F.lit(8))))).otherwise("")
        return F.concat(self.letters(whole, 16), tail, F.lit("@"), self.letters(domain, 8), F.lit(".example.org"))

    def secret(self, value: Column) -> Column:
        """As long as before, unless tried often; hexadecimal values stay so, others turn into letters."""
        start = F.regexp_extract(value, r"^(?i:[a-z_-]+\s{0,3}[=:]\s{0,3}[\"']?)|^A[KS]IA", 0)
        old = F.substr(value, F.length(start) + 1)
        size = F.length(old)
        if self.tries is not None:
            size += F.greatest(F.coalesce(self.tries[old], F.lit(0)) - SAME_LENGTH_TRIES, F.lit(0))
        new = F.left(F.repeat(self.hashed(old), F.ceil(size / 128).cast("int")), size)
        return F.concat(start, F.when(old.rlike("^[0-9a-f]+$"), new).when(old.rlike("^[0-9A-Z]+$"), F.translate(F.upper(new), "01", "XY")).otherwise(F.translate(new, HEX, "ghijkmnpqrstuvwx")))

    def name(self, value: Column) -> Column:
        words = F.split(value, " ")
        title, last = F.regexp_replace(words[0], r"\.$", ""), F.element_at(words, -1)
        male = title.isin(*MALE_TITLES) | (title.isin(*OTHER_TITLES) & ~words[1].rlike("[aя]$"))

        def written(script: str) -> Column:
            def given(word: Column) -> Column:
                code = self.hashed(word)
                return F.when(male, GIVEN_NAMES["m", script].pick(code)).otherwise(GIVEN_NAMES["f", script].pick(code))

            surname = F.initcap(syllables(self.hashed(last), script))
            return F.concat_ws(" ", words[0], F.transform(F.slice(words, F.lit(2), F.size(words) - 2), given), surname)

        return F.when(last.rlike(r"^\p{IsCyrillic}"), written("cyrillic")).otherwise(written("latin"))

    def of(self, value: Column) -> Column:
        """The surrogate of one entity, by its kind."""
        whole = {kind: value.rlike(f"^(?:{p})$") for kind, p in PATTERNS.items()}
        return (
            F.when(value == "", MARK).when(whole["email"], self.email(value)).when(whole["secret"] | whole["access_key"], self.secret(value)).when(whole["ip"], self.address(value))
            .when(whole["phone"], self.phone(value)).when(whole["ssn"], self.refilled(value, self.digits(F.regexp_replace(value, "-", "")))).when(whole["card"], self.card(value)).otherwise(self.name(value))
        )


def check_digit(digits: Column) -> Column:
    """The Luhn check digit that makes ``digits`` a valid card number."""
    doubled = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda d, i: F.when(i % 2 == 0, F.pmod(d.cast("int") * 2, F.lit(10)) + F.floor(d.cast("int") / 5).cast("int")).otherwise(d.cast("int")))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, b: a + b), F.lit(10))


def first_of(*kinds: str) -> str:
    """A pattern, as group 1, that finds what the patterns of ``kinds`` joined by ``|`` would.

    Most of a text is the inside of words, where no entity begins. So the place is looked at first, and
    the long patterns are tried only where they can match.
    """
    words, numbers = ("|".join(f"(?:{PATTERNS[k]})" for k in PATTERNS if k in kinds and (k in NUMBERS) == number) for number in (False, True))
    starts = "".join(WORD_STARTS.get(k, "") for k in kinds) + (EMAIL_START if "email" in kinds else "")
    at_words = rf"(?<![A-Za-z])(?=[{starts}])(?:{words})"
    return rf"({at_words}|(?=[0-9(+])(?:{numbers}))" if numbers else f"({at_words})"


def searched(text: Column, kinds: Iterable[str], search: Callable[[str], Column]) -> Column:
    """``search`` with the pattern for ``kinds``; texts without an @ are not searched for e-mail addresses, which could begin at every word."""
    return F.when(text.contains("@"), search(first_of(*kinds))).otherwise(search(first_of(*(k for k in kinds if k != "email"))))


def taken_apart(text: Column) -> Column:
    """The text in pieces: plain text and entities in turn."""
    whole = F.replace(text, F.lit(MARK), F.lit(MARK * 2))
    return F.split(searched(text, PATTERNS, lambda pattern: F.regexp_replace(whole, pattern, f"{MARK}$1{MARK}")), MARK, -1)


def hashed_parts(docs: DataFrame, text: str, *keys: Column) -> DataFrame:
    """What surrogates are hashed from: ``part``, whether it is a ``given`` name, and a ``value`` that has it.

    One row for each different part of all texts, or of those with equal ``keys``.
    """
    values = searched(F.col(text), ("email", "secret", "access_key", "name"), lambda pattern: F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(1)))
    found = docs.select(*keys, F.explode(values).alias("value")).distinct()
    value = F.col("value")
    secret = F.regexp_replace(value, r"^(?i:[a-z_-]+\s{0,3}[=:]\s{0,3}[\"']?)|^A[KS]IA", "")
    words = F.split(value, " ")
    surname = F.struct(F.element_at(words, -1).alias("part"), F.lit(False).alias("given"))
    given = F.transform(F.slice(words, F.lit(2), F.size(words) - 2), lambda w: F.struct(w.alias("part"), F.lit(True).alias("given")))
    whole = F.when(value.contains("@") & value.rlike(f"^(?:{PATTERNS['email']})$"), F.lower(value)).otherwise(secret)
    named = value.rlike(f"^(?:{PATTERNS['name']})$")
    each = F.when(named, F.concat(F.array(surname), given)).otherwise(F.array(F.struct(whole.alias("part"), F.lit(False).alias("given"))))
    own = [c for c in found.columns if c != "value"]
    return found.select(*own, value, F.inline(each)).where("part IS NOT NULL").groupBy(*own, "part", "given").agg(F.min("value").alias("value"))


def retries(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """part, tries: the hashed parts to be tried again so that no two different ones share a surrogate."""
    parts = stored(hashed_parts(docs, text).withColumn("tries", F.lit(0)), "surrogate_parts")
    while True:
        made = Surrogates(key, F.create_map("part", "tries"))
        other = F.regexp_extract(made.of(F.col("value")), r"(?:^(?i:[a-z_-]+\s{0,3}[=:]\s{0,3}[\"']?)|^A[KS]IA|^.* |^)(.+)$", 1)
        surrogate = F.when(F.col("given"), GIVEN_NAMES["m", "latin"].pick(made.hashed(F.col("part")))).otherwise(other)
        named = stored(parts.select("part", surrogate.alias("surrogate")), "surrogate_names")
        clash = named.groupBy("surrogate").agg(F.min("part").alias("keeps"), F.max("part").alias("most")).where("keeps <> most")
        again = stored(named.join(clash, "surrogate").where("part <> keeps").select("part", F.lit(1).alias("more")).distinct(), "surrogate_clashes")
        if again.isEmpty():
            return parts.where("tries > 0").select("part", "tries").distinct()
        parts = stored(parts.join(again, "part", "left").select("part", "given", "value", (F.col("tries") + F.coalesce("more", F.lit(0))).alias("tries")), "surrogate_parts")


def with_tries(docs: DataFrame, again: DataFrame, text: str, tries: str) -> DataFrame:
    """``docs`` with a column ``tries``: a map of the values in its text that are tried again, or null."""
    high, low = free_name(docs, "text_high"), free_name(docs, "text_low")
    keys = [F.xxhash64(text).alias(high), F.xxhash64(F.lit(1), text).alias(low)]
    mentions = stored(hashed_parts(docs, text, *keys).select(high, low, "part").distinct().join(again, "part"), "surrogate_mentions")
    maps = mentions.groupBy(high, low).agg(F.map_from_entries(F.collect_list(F.struct("part", "tries"))).alias(tries))
    if row_count_at_most(mentions, MAX_BROADCAST_MENTIONS):
        maps = F.broadcast(maps)
    return docs.select("*", *keys).join(maps, [high, low], "left").drop(high, low)


def name_parts(pieces: Column) -> Column:
    """The words of all names among the entities of a text, each with its surrogate: ``old, new``."""
    names = F.filter(pieces, lambda piece, i: (i % 2 == 1) & piece["old"].rlike(f"^(?:{PATTERNS['name']})$"))
    words = F.transform(names, lambda n: F.arrays_zip(F.slice(F.split(n["old"], " "), 2, 9).alias("old"), F.slice(F.split(n["new"], " "), 2, 9).alias("new")))
    return F.array_distinct(F.flatten(words))


def mentions_replaced(piece: Column, names: Column) -> Column:
    """Plain text with each word that is part of a known name replaced by its surrogate."""
    words = F.split(piece, r"(?<![\p{L}'-])(?=\p{Lu})|(?<=[\p{L}'-])(?![\p{L}'-])", -1)
    own = F.transform(words, lambda w: F.array_position(names["old"], F.regexp_replace(w, "['’]s?$", "")))
    return F.array_join(F.zip_with(words, own, lambda w, i: F.when(i > 0, F.concat(F.get(names["new"], (i - 1).cast("int")), F.regexp_extract(w, "['’]s?$", 0))).otherwise(w)), "")


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; a new column ``n_entities`` says how many values were."""
    pieces, count, names, tries = (free_name(docs, x) for x in ("pieces", "n_entities", "name_parts", "tries"))
    again, made = retries(docs, key, text), Surrogates(key)
    if not again.isEmpty():
        docs, made = with_tries(docs, again, text, tries), Surrogates(key, F.col(tries))
    new = F.transform(pieces, lambda piece, i: F.struct(piece.alias("old"), F.when(i % 2 == 1, made.of(piece)).otherwise(piece).alias("new")))
    apart = docs.withColumn(pieces, taken_apart(F.col(text))).withColumn(pieces, F.when(F.size(pieces) > 1, new)).withColumn(names, name_parts(F.col(pieces)))
    told = F.transform(pieces, lambda piece, i: F.when((i % 2 == 0) & (F.size(names) > 0), mentions_replaced(piece["new"], F.col(names))).otherwise(piece["new"]))
    entities = F.coalesce(F.size(F.filter(pieces, lambda piece, i: (i % 2 == 1) & (piece["old"] != ""))), F.lit(0))
    return apart.withColumns({count: F.when(F.col(pieces).isNull(), 0).otherwise(entities), text: F.coalesce(F.array_join(told, ""), F.col(text))}).drop(pieces, names, tries)
