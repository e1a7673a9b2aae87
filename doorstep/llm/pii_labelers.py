"""Regex patterns for candidate PII spans, and the labeling functions that vote on them.

A span is a struct with its ``kind``, its ``value`` and the text ``before`` and ``after`` it. The
patterns use possessive quantifiers and match only from the start of a character run, so they run
in linear time without growing the stack.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.llm.expressions import let, total

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_PART = "[A-Za-z0-9-]++"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words that introduce a name without being part of it.
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Dear|Hello|Hi|Contact|Call|Herr|Frau|Monsieur|Madame|Señor|Señora"

# Matches that pass :func:`is_valid` are always treated as PII, regardless of labeler votes.
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_PART}(?:\.{_DOMAIN_PART})++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": "[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Candidate pattern for each kind. The key order breaks ties between spans with the same start.
CANDIDATE_PATTERNS_BY_KIND = {
    "email": (
        rf"{_EMAIL_LOCAL_CHAR}++(?:@| ?[\[(]at[\])] ?){_DOMAIN_PART}"
        rf"(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_PART})++"
    ),
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])|\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}",
    "card": "[0-9]{14,19}+|[0-9]{4}(?:[ -][0-9]{4}){3}",
    "phone": (
        r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
        "(?![.-][0-9])"
    ),
    "ssn": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "iban": "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    "secret": "(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
    "address": f"[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
    "name": rf"(?=\p{{Lu}})(?!(?:{_TITLES}) ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
}
KINDS = tuple(CANDIDATE_PATTERNS_BY_KIND)

# Reject most positions cheaply: no candidate starts mid-word or with a plain lowercase word.
_SKIP_PLAIN_WORDS = r"(?<![a-z])(?!\p{Ll}*+[,.]?+\s(?![\[(]at))"
CANDIDATE_PATTERN = rf"{_SKIP_PLAIN_WORDS}(?<![\pL\pN._%+-])(?:{'|'.join(CANDIDATE_PATTERNS_BY_KIND.values())})(?![\pL\pN])"

# Stricter formats for some kinds: numbering plans, issued ranges and typical key lengths.
_COMMON_FORMATS = {
    "email": r"(?:\.|dot[\])] ?)[A-Za-z]{2,6}$",
    "ip": "^[23].{3}:",
    "phone": r"^(?:\+[0-9]{1,3} ?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}$",
    "ssn": "^(?!000|666|9)...-(?!00)..-(?!0000)",
    "iban": "^(?:AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
}

# Gazetteers: email providers, key prefixes, street types, and common given names and surnames.
_KNOWN_VALUE_PATTERNS = {
    "email": r"(?i)\b(?:gmail|googlemail|hotmail|icloud|outlook|proton|yahoo|gmx|mail[0-9]*)\b",
    "secret": "^(?:AKIA|AIza|ghp_|gho_|glpat-|sk-|sk_live_|xox[abp]-)",
    "address": r" (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Square|Court|Place|Way)\b",
    "name": (
        "^(?:Ahmed|Alice|Ana|Anna|Antonio|Barbara|Carlos|Carmen|Daniel|David|Elizabeth|Emma"
        "|Fatima|Hans|James|Jane|Jean|Jennifer|John|José|Juan|Julia|Laura|Linda|Luis|Maria|María"
        "|Marie|Mary|Michael|Mohammed|Olivia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie"
        "|Susan|Thomas|Wei|William) "
    ),
}
_SURNAMES = {
    "name": (
        " (?:Anderson|Bernard|Brown|Chen|Davis|Dubois|Fernández|Fischer|Garcia|García|González"
        "|Johnson|Jones|Khan|Kim|Kumar|Lee|López|Martin|Martínez|Meyer|Miller|Moreau|Müller|Nguyen"
        r"|Patel|Rodríguez|Schmidt|Schneider|Singh|Smith|Taylor|Wang|Weber|Williams|Wilson|Zhang)$"
    ),
}

# Words that indicate an organisation, product or place name rather than a person's name.
_NON_PERSON_WORDS = (
    r"\b(?:Airport|Bank|City|College|Company|Foundation|General|Group|Institute|License|National"
    r"|New|Public|School|Software|States|United|University)\b"
)

# Context keywords that precede each kind of PII, and those that precede common false positives.
_CUES = {
    "email": "e-?mail|contact|write to|reach me",
    "ip": "ip|ip address|client|login from",
    "card": "card|visa|mastercard|amex",
    "phone": "phone|tel|telephone|telefon|teléfono|téléphone|mobile|cell|fax|call|call me|call us",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|key|secret|password|passwd|bearer",
    "address": "address|lives?|deliver to|ship to",
    "name": "mr|mrs|ms|dr|prof|dear|herr|frau|monsieur|madame|señor|señora|name|regards|signed",
}
_NEGATIVE_CUES = (
    "version|release|commit|checksum|sha[0-9-]*|md5|isbn|order|invoice|serial|tracking"
)
_UNITS = r"^ ?(?:[€£]|(?:bytes|dollars|euros|kg|km|people|units|EUR|USD)\b)"


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(position: Column) -> Column:
        value = (F.ascii(digits.substr(-position, F.lit(1))) - ord("0")) * (
            2 - position % 2
        )
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        total(F.transform(F.sequence(F.lit(1), F.length(digits)), weight_digit)) % 10
        == 0
    )


def is_valid(kind: str, value: Column) -> Column:
    """Check whether a :data:`BASE_PATTERNS` match passes validation for its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": value.contains("@"),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": let(
            digits,
            lambda number: F.length(number).between(14, 19) & _passes_luhn(number),
        ),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Check whether ``field`` matches the pattern for the span's kind."""
    checks = (
        F.when(span["kind"] == kind, span[field].rlike(pattern))
        for kind, pattern in patterns.items()
    )
    return F.coalesce(*checks, F.lit(False))


def _preceding_cue_pattern(cues: str) -> str:
    return (
        rf"(?iu)(?<!\pL)(?:{cues})(?: (?:number|no|is|at|on)){{0,2}}[^\pL\pN]{{0,5}}\z"
    )


def _validation_vote(span: Column) -> Column:
    """Vote 1 if valid, -1 if invalid, or 0 if no check applies (e.g. no phone country code)."""
    preconditions = {"email": "@", "ip": r"\.", "card": "", "phone": r"^\+"}
    checks = (
        F.when(span["kind"] == kind, is_valid(kind, span["value"]))
        for kind in preconditions
    )
    vote = 2 * F.coalesce(*checks).cast("int") - 1
    return F.when(_matches_kind_pattern(span, "value", preconditions), vote).otherwise(
        0
    )


def _positive_labeler(
    field: str, patterns: Mapping[str, str]
) -> Callable[[Column], Column]:
    return lambda span: _matches_kind_pattern(span, field, patterns).cast("int")


def _negative_labeler(field: str, pattern: str) -> Callable[[Column], Column]:
    return lambda span: -span[field].rlike(pattern).cast("int")


# Each labeling function returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_check": _validation_vote,
    "regex_usual_form": _positive_labeler("value", _COMMON_FORMATS),
    "regex_placeholder": _negative_labeler(
        "value", r"^(\p{L}+) \1\b|^\W*([0-9])(?:\2|\W)*+$"
    ),
    "gazetteer_listed": _positive_labeler("value", _KNOWN_VALUE_PATTERNS),
    "gazetteer_surname": _positive_labeler("value", _SURNAMES),
    "gazetteer_impersonal": _negative_labeler("value", _NON_PERSON_WORDS),
    "context_cue": _positive_labeler(
        "before", {kind: _preceding_cue_pattern(cues) for kind, cues in _CUES.items()}
    ),
    "context_counter_cue": _negative_labeler(
        "before", _preceding_cue_pattern(_NEGATIVE_CUES)
    ),
    "context_unit": _negative_labeler("after", _UNITS),
}

# Context features for the final classifier, in addition to the votes and the kind.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "is_assigned": lambda span: span["before"].rlike(r"""[=:] ?["']?\z"""),
    "is_quoted": lambda span: span["after"].rlike("""^["']"""),
    "starts_sentence": lambda span: span["before"].rlike(r"(?:[.!?] |\n)\z"),
}
