"""SQL expressions that extract candidate PII spans and apply weak labelers to them.

A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy: their reliability is
estimated from their agreement. Patterns are possessive and anchored to the start of a run, so they
take linear time and cannot overflow the stack on any text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.llm.arrays import let, prefix_scan

# Gazetteers: common given names, street suffixes, and words in organisation or place names.
GIVEN_NAMES = (
    "Ahmed Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth "
    "Emily Emma Fatima Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer "
    "Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria "
    "María Marie Mary Michael Mohammed Monika Nathalie Olivia Patricia Paul Peter Pierre Priya "
    "Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki"
)
STREET_WORDS = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
)
PUBLIC_WORDS = "Airport Bank Company Foundation Hospital Inc Ltd Museum Park School Street University"

# Context keywords: titles that precede a person's name, and words that indicate a non-PII value.
TITLES = "Dear Dr Frau Herr Mme Monsieur Mr Mrs Ms Prof Señor Señora Sra"
IMPERSONAL_BEFORE = (
    "build checksum commit doi hash invoice isbn md5 order sha sha1 sha256 sku version"
)
IMPERSONAL_AFTER = "bytes dollars euros gmbh inc km ltd metres miles seconds"

_NEVER_MATCH_PATTERN = "(?!)"
_PLACEHOLDER_PATTERN = r"(\w)\1{5}|1234567"
_CONTEXT_CHARS = 40


def _build_keyword_pattern(words: str) -> str:
    return rf"(?<![\p{{L}}0-9])(?:{'|'.join(words.split())})(?![\p{{L}}0-9])"


def _extract_digits(surface: Column) -> Column:
    return F.regexp_replace(surface, "[^0-9]", "")


def _is_ipv4_address(surface: Column) -> Column:
    octets = F.split(surface, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(surface: Column) -> Column:
    """Validate a card number's length and Luhn checksum.

    Returns null (abstain) if only the checksum fails, since the number may be mistyped.
    """

    def to_luhn_term(digit: Column, i: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(surface)), ""), to_luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(~F.length(_extract_digits(surface)).between(14, 19), False).when(
        passes_luhn, True
    )


def _is_iban(surface: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10)
        return F.concat(remainder.cast("string"), value).cast("int") % 97

    rotated = F.regexp_replace(F.replace(surface, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


@dataclass(frozen=True)
class SpanFinder:
    """A regex that extracts candidate spans, plus the labeler rules for that kind of span.

    `check` validates the format; a `certain` finder's spans are always kept when it passes.
    `layout`, `listed` and `public` are regexes matched against the span, and `before` and `after`
    are context keywords. A text is searched only if it contains the character that `needs` names.
    """

    kind: str
    pattern: str
    needs: str | None = "digit"
    check: Callable[[Column], Column] = lambda surface: F.lit(None).cast("boolean")
    certain: bool = False
    layout: str = _NEVER_MATCH_PATTERN
    listed: str = _NEVER_MATCH_PATTERN
    public: str = _NEVER_MATCH_PATTERN
    before: str = _NEVER_MATCH_PATTERN
    after: str = _NEVER_MATCH_PATTERN


_PHONE_HINTS = {
    "layout": r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$|[0-9]{3}-[0-9]{3}-[0-9]{4}$",
    "public": r"^(?:\+1 ?)?\(?8(?:00|66|77|88)",
    "before": "call cell fax mobile móvil phone tel telefon teléfono téléphone whatsapp",
    "after": "ext extension",
}
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

FINDERS = (
    SpanFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at",
        check=lambda surface: F.lit(True),
        certain=True,
        layout=r"\.[A-Za-z]{2,}+$",
        listed=r"(?i)\.(?:com|de|edu|es|fr|net|org|uk)$",
        public=r"(?i)^(?:admin|info|no-?reply|sales|support|webmaster)@",
        before="contact correo courriel email mail mailto write",
    ),
    SpanFinder(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=_is_ipv4_address,
        certain=True,
        public=r"^(?:0|10|127|192\.168|255)\.",
        before="address client host ip login",
    ),
    SpanFinder(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        check=_is_card_number,
        certain=True,
        layout=r"^(?:[0-9]{4}[ -]?){3}[0-9]{4}$",
        listed=r"^(?:4[0-9]|5[1-5]|3[47])(?:[ -]?[0-9]){13,14}$",
        before="amex card carte karte mastercard tarjeta visa",
        after="cvc cvv exp expires expiry",
    ),
    SpanFinder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda surface: F.length(_extract_digits(surface)).between(10, 15),
        certain=True,
        **_PHONE_HINTS,
    ),
    SpanFinder(
        "phone",
        r"(?<![\w.-])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3}[ .-][0-9]{3,4}(?![\w-]|\.[0-9])",
        **_PHONE_HINTS,
    ),
    SpanFinder(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        check=lambda surface: ~surface.rlike("^(?:000|666|9)|-00-|0000$"),
        before="security social ssn",
    ),
    SpanFinder(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        check=_is_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        before="account compte cuenta iban konto",
    ),
    SpanFinder(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        listed="^(?:AIza|AKIA|gh[opsu]_|sk[-_]|xox[abp]-)",
        before="apikey auth bearer credential key passwd password secret token",
    ),
    SpanFinder(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,3}}",
        listed=_build_keyword_pattern(STREET_WORDS) + "$",
        before="address deliver lives resides ship",
        after="apartment apt flat floor suite",
    ),
    SpanFinder(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_build_keyword_pattern(TITLES)})({_CAPITALISED_WORD_PATTERN})"
        rf"(?: (?!\1){_CAPITALISED_WORD_PATTERN}){{1,2}}",
        needs=None,
        listed=_build_keyword_pattern(GIVEN_NAMES) + " ",
        public=_build_keyword_pattern(PUBLIC_WORDS),
        before=f"{TITLES} name named patient signed",
        after="aged born said says wrote",
    ),
)

LABELERS = ("format_rule", "layout", "gazetteer", "words_before", "words_after")

# Span classifier features in addition to the votes and the kind.
SHAPE_FEATURES: dict[str, Callable[[Column], Column]] = {
    "short": lambda span: F.length(span.surface) < 12,
    "long": lambda span: F.length(span.surface) >= 32,
    "unbroken": lambda span: span.surface.rlike(r"^\w++$"),
    "assigned": lambda span: span.before.rlike(r"""[:=]\s*["']?$"""),
    "opens_sentence": lambda span: span.before.rlike(r"(?:^|[.!?\n])\s*$"),
}


def find_candidate_spans(text: Column) -> Column:
    """Return every finder's leftmost, non-overlapping matches in `text`, which may be null.

    Each match has `start` and exclusive `end` in code points, its `finder` index, a `certain` flag,
    the labelers' `votes` and its `shape` features.
    """

    def run_finders(char_flags: Column) -> Column:
        span_arrays = []
        for finder_idx, finder in enumerate(FINDERS):
            matches = F.regexp_extract_all(text, F.lit(finder.pattern), 0)
            if finder.needs:
                matches = F.when(char_flags[finder.needs], matches)
            span_arrays.append(_build_labelled_spans(text, matches, finder_idx))
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    return let(
        F.struct(text.rlike("[0-9]").alias("digit"), text.contains("@").alias("at")),
        run_finders,
    )


def _build_labelled_spans(text: Column, matches: Column, finder_idx: int) -> Column:
    """Build labelled spans from a finder's matches, or return null if there are none.

    Offsets are computed from the lengths of the matches and the gaps between them.
    """
    finder = FINDERS[finder_idx]

    def label_span(span: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(span.surface)).alias("start"),
            F.lit(finder_idx).alias("finder"),
            end.alias("end"),
            (F.lit(finder.certain) & span.check.eqNullSafe(True)).alias("certain"),
            F.array(*_apply_labelers(finder, span)).alias("votes"),
            F.array(
                *(
                    feature_fn(span).cast("int")
                    for feature_fn in SHAPE_FEATURES.values()
                )
            ).alias("shape"),
        )

    def build_spans(surfaces: Column, gaps: Column) -> Column:
        def add_context(surface: Column, i: Column) -> Column:
            return F.struct(
                surface.alias("surface"),
                finder.check(surface).alias("check"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        end_deltas = F.transform(
            surfaces, lambda surface, i: F.length(gaps[i]) + F.length(surface)
        )
        return F.zip_with(
            F.transform(surfaces, add_context), prefix_scan(end_deltas, add), label_span
        )

    def build_spans_if_matched(surfaces: Column) -> Column:
        spans = let(
            F.split(text, finder.pattern), lambda gaps: build_spans(surfaces, gaps)
        )
        return F.when(F.size(surfaces) > 0, spans)

    return let(matches, build_spans_if_matched)


def _apply_labelers(finder: SpanFinder, span: Column) -> list[Column]:
    def vote(is_positive: Column, is_negative: Column) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def is_preceded_by(words: str) -> Column:
        return span.before.rlike(
            rf"(?iu){_build_keyword_pattern(words)}\W*+(?:\w++\W++){{0,2}}$"
        )

    def is_followed_by(words: str) -> Column:
        return span.after.rlike(rf"(?iu)^\W*+{_build_keyword_pattern(words)}")

    return [
        vote(span.check, ~span.check),
        vote(
            span.surface.rlike(finder.layout), span.surface.rlike(_PLACEHOLDER_PATTERN)
        ),
        vote(span.surface.rlike(finder.listed), span.surface.rlike(finder.public)),
        vote(is_preceded_by(finder.before), is_preceded_by(IMPERSONAL_BEFORE)),
        vote(is_followed_by(finder.after), is_followed_by(IMPERSONAL_AFTER)),
    ]
