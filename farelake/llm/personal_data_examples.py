"""Generate training examples by inserting synthetic PII and hard negatives into text from an unlabelled corpus."""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import bounded_sample, text_or_empty, with_arrow_columns
from farelake.llm.segments import GIVEN_NAMES, TITLES, luhn_sum
from farelake.llm.spans import SPANS_TYPE, Span
from farelake.workspace import materialize_to_parquet

# Templates per PII type. "#" is a random digit, a name in braces is a placeholder, and ‹ and › delimit the entity.
PII_TEMPLATES = {
    "email": (
        "‹{word}.##@{word}#.{word}.{domain}›",
        "‹{word}@{word}.{domain}›",
        "‹{Given}.{Word}@{word}.{domain}›",
        "‹{word} [at] {word} [dot] {domain}›",
        "‹{word}(at){word}.{domain}›",
        "‹{word}.{word} [at] {word}.{domain}›",
    ),
    "ip": (
        "‹{octet}.{octet}.{octet}.{octet}›",
        "‹2001:db8:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}›",
    ),
    "card": ("‹{card}›",),
    "phone": (
        "‹+# (###) ###-####›",
        "‹+## ## #### ####›",
        "‹+## # ## ## ## ##›",
        "‹+#-###-###-####›",
        "‹+###########›",
        "‹(###) ###-####›",
        "‹###-###-####›",
        "‹###.###.####›",
        "‹0# ## ## ## ##›",
        "‹0### #######›",
        "‹0## #### ####›",
    ),
    "ssn": ("‹###-##-####›",),
    "iban": (
        "‹{AA}## #### #### #### #### ##›",
        "‹{AA}## {AA}{AA} #### #### #### ##›",
        "‹{AA}####################›",
    ),
    "name": (
        "‹{Given} {Word}›",
        "‹{Given} {Given} {Word}›",
        "{Title} ‹{Word}›",
        "{Title} ‹{Given} {Word}›",
    ),
    "address": ("‹{number} {Word} {Street}›", "‹{number} {Word} {Word} {Street}›"),
}
# Text that resembles PII but is not: versions, dates, amounts, order numbers and headings.
HARD_NEGATIVE_TEMPLATES = (
    "#.#",
    "{Word} #.#",
    "{Word} {Word}, {Word} #.#",
    "{AA} {AA}-{AA} #.#",
    "version #",
    "v#.##.#",
    "#.#.3###.#",
    "20##-##-##",
    "##/##/####",
    "##:##:##",
    "{number} {Word} 20##",
    "{number}",
    "{number} {number} {number}",
    "{number} {Word} {Word}",
    "({number})",
    "19##-20##",
    "$#,###.##",
    "+##%",
    "##########",
    "978-#-###-#####-#",
    "{not_card}",
    "{hex}{hex}{hex}{hex}",
    "{AA}#{AA}{AA}##{AA}#",
    "@{word}",
    "{word}@#.#.#",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "{AA} {Word} {Word} {Word}",
    "{Echo}",
)
STREET_SUFFIXES = (
    "Street",
    "Road",
    "Avenue",
    "Lane",
    "Drive",
    "Boulevard",
    "St",
    "Ave",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es")


def bootstrap_examples(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 500,
    examples: int = 5_000,
) -> DataFrame:
    """Generate about ``examples`` rows of ``text`` and ``spans`` from the words of up to ``max_documents`` documents.

    Only alphabetic words are reused, so that real PII in the corpus is not labelled as a negative example.
    """
    sample = materialize_to_parquet(
        bounded_sample(documents.select(key, text), max_documents, key)
    )
    examples_per_document = examples // max(sample.count(), 1)

    def generate_batch(texts: pa.Array) -> list:
        return [
            [
                list(_generate_examples(source_text, examples_per_document))
                for source_text in texts.to_pylist()
            ]
        ]

    generated = with_arrow_columns(
        sample,
        generate_batch,
        [text_or_empty(text)],
        f"made array<struct<text: string, spans: {SPANS_TYPE}>>",
    )
    return materialize_to_parquet(generated.select(F.inline("made")))


def _generate_examples(text: str, count: int) -> Iterator[tuple[str, list[Span]]]:
    rng = random.Random(text)
    words = re.findall(r"(?<!\S)[^\W\d_]{2,24}[.,]?(?!\S)", text.lower()) or ["word"]

    def sample_context() -> str:
        start = rng.randrange(len(words))
        passage = " ".join(words[start : start + rng.choice([0, 1, 3, 3, 3])])
        return passage.capitalize() if rng.random() < 0.1 else passage

    for _ in range(count):
        pii_type = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.6 else None
        template = rng.choice(
            PII_TEMPLATES[pii_type] if pii_type else HARD_NEGATIVE_TEMPLATES
        )
        rendered = re.sub(
            r"#|\{(\w+)\}",
            lambda match: _fill_placeholder(match[1], words, rng),
            template,
        )
        annotated = f"{sample_context()} {rendered}{rng.choice(['', '', '.', ','])} {sample_context()}".strip()
        spans = (
            [(pii_type, annotated.index("‹"), annotated.index("›") - 1)]
            if pii_type
            else []
        )
        yield re.sub("[‹›]", "", annotated), spans


def _fill_placeholder(
    placeholder: str | None, words: list[str], rng: random.Random
) -> str:
    match placeholder:
        case "word":
            return rng.choice(words).rstrip(".,")
        case "Word":
            return _fill_placeholder("word", words, rng).capitalize()
        case "Echo":
            return " ".join([_fill_placeholder("Word", words, rng)] * rng.randint(2, 6))
        case "Given":
            return rng.choice(GIVEN_NAMES)
        case "Title":
            return rng.choice(TITLES) + rng.choice([".", ""])
        case "Street":
            return rng.choice(STREET_SUFFIXES)
        case "domain":
            return rng.choice(TOP_LEVEL_DOMAINS)
        case "AA":
            return "".join(rng.choices(string.ascii_uppercase, k=2))
        case "number":
            return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
        case "octet":
            return str(rng.randrange(256))
        case "hex":
            return f"{rng.randrange(1 << 16):x}"
        case "card" | "not_card":
            digits = [
                rng.randint(3, 6),
                *rng.choices(range(10), k=rng.choice([13, 14, 14])),
            ]
            checksum_error = 0 if placeholder == "card" else rng.randint(1, 9)
            card_number = "".join(
                map(str, [*digits, (checksum_error - luhn_sum([*digits, 0])) % 10])
            )
            return rng.choice(["", " ", "-"]).join(re.findall(".{1,4}", card_number))
    return rng.choice(string.digits)
