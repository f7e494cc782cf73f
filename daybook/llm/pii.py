"""Pseudonymisation of personal data (PII) with keyed, format-preserving surrogates.

E-mail and IP addresses, phone, payment card, bank account and social security numbers, access
tokens and names are detected by regex. Each mention is normalised to an entity, so that variants in
letter case or formatting are treated as the same value. Each entity's surrogate is generated from a
keyed hash, and regenerated if it collides with another entity's surrogate or any real entity in the
corpus. The mapping from entities to surrogates is therefore consistent and one-to-one across the
whole corpus.

Only built-in Spark functions are used. Collision checks run on distinct entities only.
"""

import hashlib
import re
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.documents import (
    DOC_KEY,
    join_doc_attributes,
    doc_key_columns,
    bind_once,
    temp_column_name,
)
from daybook.llm.names import NAME_STYLES, TITLES, NameStyle
from daybook.workspace import stage, stage_with_metrics

_HEX = r"\p{XDigit}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Patterns are tried in order. The token pattern depends on surrounding text, so it comes last.
PATTERNS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?={_HEX}{{4}}:)(?=[a-fA-F:]{{0,38}}\d)(?:{_HEX}{{1,4}}:){{1,7}}"
    rf"(?:(?:{_HEX}{{1,4}}:){{6}}{_HEX}{{1,4}}|(?::{_HEX}{{1,4}}){{1,6}})",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
    "card": r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ ().-]{0,2}\d){7,14}",
    "token": r"""(?<=[ "':=])(?=[\w-]{20})"""
    r"""(?<=(?i:token|secret|key|password)["']? ?[:=] ?["']?)[\w-]++""",
}

_WORD_START = r"(?<![\p{L}\d])"
_WORD_END = r"(?![\p{L}\d])"
_ENTITY_KEY = ("kind", "entity")
# Early attempts pick from the given name lists, and repeated collisions lengthen the surrogate.
_LISTED_NAME_ATTEMPTS = 2
_ATTEMPTS_PER_LENGTH = 4


def replace_personal_data(
    docs: DataFrame,
    key: str,
    styles: Sequence[NameStyle] = NAME_STYLES,
    max_attempts: int = 40,
    count_column: str = "n_replaced",
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add the number of mentions replaced.

    Surrogates preserve the format, letter case and script of the mention, a phone's country code,
    an e-mail's top-level domain, a card's first digit, an IBAN's country, valid checksums, and a
    name's gender. A long number that fails the Luhn check is left unchanged. A name is a listed
    given name or a title, followed by a capitalised word; its parts are then replaced wherever they
    occur in that document.

    The same ``key`` and corpus give the same result. Values derived from the key appear in query
    plans, so Spark's logs are as sensitive as the key. Texts without mentions, including null and
    empty ones, are returned unchanged; see the package docs for other edge cases. Raises
    ``ValueError`` if an entity has no unused surrogate after ``max_attempts`` attempts.
    """
    pattern = _build_mention_pattern(F.col("text"), styles)
    matches = F.posexplode(F.regexp_extract_all("text", pattern, 0)).alias(
        "place", "mention"
    )
    mentions = stage(
        docs.select(*doc_key_columns(), matches)
        .withColumn("kind", _classify_mention(F.col("mention"), styles))
        .withColumn("entity", _normalise_mention(F.col("mention"), F.col("kind")))
    )
    entities = (
        mentions.filter(F.col("kind") != "number").select(*_ENTITY_KEY).distinct()
    )
    surrogates = _assign_surrogates(entities, key, styles, max_attempts)

    replacement = F.coalesce(
        _match_mention_format(F.col("mention"), F.col("surrogate")), "mention"
    )
    edit_struct = F.struct(
        "place", replacement.alias("text"), F.isnotnull("surrogate").alias("replaced")
    )
    edits_column = temp_column_name(docs, "edits")
    edits_by_doc = (
        mentions.join(surrogates, list(_ENTITY_KEY), "left")
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set(edit_struct)).alias(edits_column))
    )
    rewritten = _interleave(F.split("text", pattern), F.col(edits_column)["text"])
    replaced_count = F.array_size(F.filter(edits_column, lambda edit: edit["replaced"]))
    updated_columns = {
        "text": F.when(F.isnotnull(edits_column), rewritten).otherwise(F.col("text")),
        count_column: F.zeroifnull(replaced_count),
    }
    return (
        join_doc_attributes(docs, edits_by_doc)
        .withColumns(updated_columns)
        .drop(edits_column)
    )


def _build_mention_pattern(text: Column, styles: Sequence[NameStyle]) -> Column:
    """Build a per-text regex matching all fixed formats and the parts of full names in the text."""
    given = "|".join(re.escape(name) for style in styles for name in style.given_names)
    title = rf"(?<={_WORD_START}(?:{'|'.join(TITLES)})\.? )"
    family = r"\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
    full_name = rf"(?=\p{{Lu}}){_WORD_START}(?:(?:(?:{given}) ){{1,3}}|{title}){family}{_WORD_END}"
    fixed_formats = f"{_WORD_START}(?:{'|'.join(PATTERNS.values())}"

    def add_name_parts(names: Column) -> Column:
        parts = F.array_join(
            F.array_distinct(F.split(F.array_join(names, " "), "[ -]")), "|"
        )
        case_variants = F.format_string(r"|(?=\p{Lu})(?:%s|%s)", parts, F.upper(parts))
        name_pattern = F.when(F.size(names) > 0, case_variants).otherwise("")
        return F.concat(F.lit(fixed_formats), name_pattern, F.lit(f"){_WORD_END}"))

    return bind_once(F.regexp_extract_all(text, F.lit(full_name), 0), add_name_parts)


def _classify_mention(mention: Column, styles: Sequence[NameStyle]) -> Column:
    """Return the matching pattern name, ``given``, ``family``, or ``number`` for an invalid card."""
    given_names = [name.lower() for style in styles for name in style.given_names]
    is_invalid_card = mention.rlike(f"^{PATTERNS['card']}$") & (
        _luhn_sum(_strip_separators(mention)) % 10 != 0
    )
    return F.coalesce(
        F.when(is_invalid_card, "number"),
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in PATTERNS.items()
        ),
        F.when(
            F.array_contains(_string_array_literal(given_names), F.lower(mention)),
            "given",
        ),
        F.when(mention.rlike(r"^(?![\w-]{20})\p{L}+$"), "family").otherwise("token"),
    )


def _normalise_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form. Phone numbers are identified by their last ten digits."""
    phone_digits = _strip_separators(F.regexp_replace(mention, r"^\+\d", ""))
    return (
        F.when(kind == "phone", F.right(phone_digits, F.lit(10)))
        .when(kind.isin("card", "iban", "ssn"), _strip_separators(mention))
        .when(kind == "token", mention)
        .otherwise(F.lower(mention))
    )


def _match_mention_format(mention: Column, surrogate: Column) -> Column:
    """Apply the mention's separators or letter case to the surrogate."""
    prefix = F.left(
        _strip_separators(mention),
        F.length(_strip_separators(mention)) - F.length(surrogate),
    )
    formatted = _interleave(
        F.split(mention, r"\w"), _split_characters(F.concat(prefix, surrogate))
    )
    return (
        F.when(F.col("kind").isin("phone", "card", "iban", "ssn"), formatted)
        .when(F.col("kind") == "token", surrogate)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .when(mention.rlike(r"^\p{Lu}"), _capitalise(surrogate))
        .otherwise(surrogate)
    )


def _assign_surrogates(
    entities: DataFrame, key: str, styles: Sequence[NameStyle], max_attempts: int
) -> DataFrame:
    """Assign each entity a unique ``surrogate`` that does not collide with any real entity."""
    pending, assigned = stage(entities), []
    reserved = pending.select(F.col("entity").alias("surrogate"))
    for attempt in range(max_attempts):
        candidates = pending.withColumn(
            "surrogate", _generate_surrogate(key, styles, attempt)
        )
        accepted = (
            candidates.join(reserved, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct(*_ENTITY_KEY)).alias("winner"))
            .select("winner.*", "surrogate")
        )
        result, metrics = stage_with_metrics(
            pending.join(accepted, list(_ENTITY_KEY), "left"),
            refused=F.count_if(F.isnull("surrogate")),
        )
        assigned.append(result.filter(F.isnotnull("surrogate")))
        if not metrics["refused"]:
            return reduce(DataFrame.union, assigned)
        pending = result.filter(F.isnull("surrogate")).select(*_ENTITY_KEY)
        reserved = reserved.union(assigned[-1].select("surrogate"))
    raise ValueError(
        f"some entities found no free surrogate in {max_attempts} attempts"
    )


def _generate_surrogate(key: str, styles: Sequence[NameStyle], attempt: int) -> Column:
    kind = F.col("kind")
    entity = F.col("entity")
    extra_length = attempt // _ATTEMPTS_PER_LENGTH

    def generate_from_seed(seed: Column) -> Column:
        return (
            F.when(
                kind == "email",
                _generate_email(entity, seed, key, styles, extra_length),
            )
            .when(
                kind == "ip", _generate_ip(entity, seed, keep_widths=not extra_length)
            )
            .when(kind == "card", _generate_card_number(entity, seed))
            .when(kind == "iban", _generate_iban(entity, seed))
            .when(
                kind.isin("given", "family"),
                _generate_name(kind, entity, seed, styles, attempt),
            )
            .otherwise(_scramble(entity, seed))
        )

    return bind_once(
        _hmac(key, F.concat_ws(":", F.lit(attempt), kind, entity)), generate_from_seed
    )


def _generate_email(
    address: Column,
    seed: Column,
    key: str,
    styles: Sequence[NameStyle],
    extra_length: int,
) -> Column:
    """Generate a surrogate e-mail. Addresses that share a domain get the same surrogate domain."""
    user, host, tld = (
        F.regexp_extract(address, r"^(.*@)(.*)(\..*)$", group) for group in (1, 2, 3)
    )
    user = F.concat(F.repeat(F.left(user, F.lit(1)), extra_length), user)
    new_host = bind_once(
        _hmac(key, host), lambda host_seed: _scramble(host, host_seed, styles)
    )
    return F.concat(_scramble(user, seed, styles), new_host, tld)


def _generate_ip(address: Column, seed: Column, keep_widths: bool) -> Column:
    def generate_octet(octet: Column, position: Column) -> Column:
        if not keep_widths:
            return _seeded_randint(seed, position, F.lit(256))
        range_starts = F.lit([1, 10, 100])
        range_sizes = F.lit([9, 90, 155])
        return range_starts[F.length(octet) - 1] + _seeded_randint(
            seed, position, range_sizes[F.length(octet) - 1]
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    middle = _scramble(number.substr(F.lit(2), F.length(number) - 2), seed)
    return bind_once(
        F.concat(F.left(number, F.lit(1)), middle),
        lambda body: F.concat(
            body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
        ),
    )


def _generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code, a new account and ISO 13616 check digits."""
    country = F.left(number, F.lit(2))

    def add_check_digits(account: Column) -> Column:
        chars = _split_characters(F.concat(account, country, F.lit("00")))
        values = F.transform(chars, lambda char: F.conv(char, 36, 10))
        remainder = F.aggregate(
            values, F.lit(0), lambda acc, n: F.concat(acc, n).cast("int") % 97
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    return bind_once(_scramble(F.substr(number, F.lit(5)), seed), add_check_digits)


def _generate_name(
    kind: Column, name: Column, seed: Column, styles: Sequence[NameStyle], attempt: int
) -> Column:
    """Generate a name in the first matching style, or scramble it if its script has no style."""
    positions = F.sequence(F.lit(0), F.lit(3 + 2 * (attempt // _ATTEMPTS_PER_LENGTH)))
    style_candidates = []
    for style in styles:
        given_names = _string_array_literal(
            [given.lower() for given in style.given_names]
        )
        is_family = name.rlike(
            rf"^(?=\p{{Is{style.script}}}).*(?:{style.family_marks})$"
        )
        matches_style = F.when(
            kind == "given", F.array_contains(given_names, name)
        ).otherwise(is_family)
        ending = F.when(kind == "given", style.given_ending).otherwise(
            style.family_ending
        )
        alphabets = _string_array_literal([style.consonants, style.vowels])
        fields = (
            given_names.alias("listed"),
            alphabets.alias("sounds"),
            ending.alias("ending"),
        )
        style_candidates.append(F.when(matches_style, F.struct(*fields)))

    def generate_from_style(style: Column) -> Column:
        stem = F.transform(
            positions,
            lambda position: _seeded_choice(
                style["sounds"][position % 2], seed, position
            ),
        )
        synthetic_name = F.concat(F.array_join(stem, ""), style["ending"])
        if attempt >= _LISTED_NAME_ATTEMPTS:
            return synthetic_name
        listed_name = style["listed"][
            _seeded_randint(seed, F.lit(0), F.array_size(style["listed"]))
        ]
        return F.when(kind == "given", listed_name).otherwise(synthetic_name)

    return F.coalesce(
        bind_once(F.coalesce(*style_candidates), generate_from_style),
        _scramble(name, seed),
    )


def _scramble(value: Column, seed: Column, styles: Sequence[NameStyle] = ()) -> Column:
    """Replace each letter and digit with one of the same class. Hex values remain valid hex."""
    alphabet_size = F.when(
        value.rlike(rf"^(?:{_HEX}{{16,}}$|{_HEX}{{4}}:)"), 6
    ).otherwise(26)
    script_letters = {style.script: style.consonants + style.vowels for style in styles}

    def replace_char(char: Column, position: Column, alphabet_size: Column) -> Column:
        alphabet = F.coalesce(
            F.when(char.rlike(r"\d"), digits),
            *(
                F.when(char.rlike(rf"\p{{Is{script}}}"), letters)
                for script, letters in script_letters.items()
            ),
            F.when(
                char.rlike(r"\p{Lu}"), F.left(F.lit(ascii_uppercase), alphabet_size)
            ),
            F.when(
                char.rlike(r"\p{L}"), F.left(F.lit(ascii_lowercase), alphabet_size)
            ).otherwise(char),
        )
        return _seeded_choice(alphabet, seed, position)

    scrambled = bind_once(
        alphabet_size,
        lambda n: F.transform(
            _split_characters(value), lambda c, i: replace_char(c, i, n)
        ),
    )
    return F.array_join(scrambled, "")


def _hmac(key: str, message: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104), keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _seeded_randint(seed: Column, position: Column, upper_bound: Column) -> Column:
    return F.pmod(F.xxhash64(position, seed), upper_bound).cast("int")


def _seeded_choice(alphabet: Column, seed: Column, position: Column) -> Column:
    return bind_once(
        alphabet,
        lambda chars: chars.substr(
            _seeded_randint(seed, position, F.length(chars)) + 1, F.lit(1)
        ),
    )


def _luhn_sum(number: Column) -> Column:
    """Compute the Luhn sum: double every second digit from the right, then add all the digits."""
    weighted = F.transform(
        _split_characters(F.reverse(number)),
        lambda digit, i: (F.ascii(digit) - ord("0")) * (1 + i % 2),
    )
    return F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )


def _interleave(outer: Column, inner: Column) -> Column:
    """Concatenate ``outer[0]``, ``inner[0]``, ``outer[1]`` and so on into one string."""
    return F.array_join(
        F.zip_with(outer, inner, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _capitalise(value: Column) -> Column:
    return F.overlay(value, F.upper(F.left(value, F.lit(1))), 1, 1)


def _strip_separators(value: Column) -> Column:
    """Remove separators (non-word characters) from a number."""
    return F.regexp_replace(value, r"\W", "")


def _split_characters(value: Column) -> Column:
    return F.split(value, "")


def _string_array_literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")
