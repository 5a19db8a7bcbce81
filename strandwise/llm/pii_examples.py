"""Labelled training examples for the span classifier, for corpora that have no annotations.

Synthetic values are inserted into sentences in four languages and into passages from the corpus, with a cue word,
with a misleading cue further away, or with no cue. Hard negatives are also mined from the corpus.
"""

import json
import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from strandwise.llm.pii_candidates import find_candidates, kind_name
from strandwise.llm.pii_phrases import LANGUAGES, PhraseTemplates
from strandwise.llm.pii_values import (
    AMBIGUOUS_FORMATS,
    NON_PII_FORMATS,
    DISTINCTIVE_FORMATS,
    choices,
    generate_value,
    generate_word,
)
from strandwise.sources.files import FileSystem
from strandwise.sources.workspace import scratch_folder, scratch_table

NUM_EXAMPLES = 16_000
NUM_SAMPLED_DOCUMENTS = 10_000
# Maximum passages of each type taken from the sampled documents, and the approximate words per passage.
NUM_PASSAGES = 2_000
PASSAGE_WORDS = 16

_TOPIC_WEIGHTS = {
    "phone": 30,
    "email": 10,
    "ip": 5,
    "card": 4,
    "code": 24,
    "amount": 11,
    "moment": 9,
    "place": 7,
}
_EXAMPLES_PER_FILE = 1_000
_EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def build_corpus_examples(
    docs: DataFrame,
    count: int = NUM_EXAMPLES,
    sampled_documents: int = NUM_SAMPLED_DOCUMENTS,
) -> DataFrame:
    """Return ``count`` synthetic examples embedded in prose from ``docs``, plus corpus passages with hard negatives.

    The synthetic examples come from :func:`generate_synthetic_examples`. Both sets use about ``sampled_documents``
    texts, sampled by hash, so they reflect the corpus's own languages. A passage is used for hard negatives only
    if each of its candidates is ``certain``, fails its checksum or is embedded in a longer token. This prevents
    unannotated PII from being labelled as negative.
    """
    fraction = sampled_documents / max(docs.count(), 1)
    sampled = docs.filter(pmod(xxhash64("text"), 2**32) < fraction * 2**32)
    passage_pattern = lit(rf"(?<!\S)(?:\S{{1,80}}+(?:\s|\z)){{1,{PASSAGE_WORDS}}}")
    passages = sampled.select(
        explode(regexp_extract_all("text", passage_pattern, 0)).alias("text")
    )
    passages = scratch_table(
        passages.withColumn("is_plain", ~col("text").rlike("[0-9@]"))
    )
    plain, non_plain = (
        passages.filter(condition).distinct()
        for condition in ("is_plain", "NOT is_plain")
    )
    plain, non_plain = (
        df.orderBy(xxhash64("text")).limit(NUM_PASSAGES) for df in (plain, non_plain)
    )
    scanned = scratch_table(
        scratch_table(plain.union(non_plain)).withColumn(
            "found", find_candidates(col("text"))
        )
    )

    prose = sorted(
        row.text
        for row in scanned.filter("is_plain AND size(found) = 0")
        .select("text")
        .collect()
    )
    unambiguous = scanned.filter(
        "NOT is_plain AND forall(found, it -> it.certain OR it.refuted)"
    )
    certain_spans = F.filter("found", lambda span: span["certain"])
    spans = transform(
        certain_spans,
        lambda span: struct(kind_name(span["kind"]), span["start"], span["end"]),
    )
    return generate_synthetic_examples(docs.sparkSession, count, prose=prose).union(
        unambiguous.select("text", spans)
    )


def generate_synthetic_examples(
    spark: SparkSession,
    count: int = NUM_EXAMPLES,
    seed: int = 0,
    prose: Sequence[str] = (),
) -> DataFrame:
    """Generate ``text`` with labelled ``spans`` (``kind``, ``start``, ``end``), embedding some values in ``prose``."""
    rng = random.Random(seed)
    folder = scratch_folder(spark, "examples")
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    # Writing the examples to files keeps them out of the query plan and avoids needing Python on the executors.
    for offset in range(0, count, _EXAMPLES_PER_FILE):
        rows = [
            _generate_example(rng, prose)
            for _ in range(min(_EXAMPLES_PER_FILE, count - offset))
        ]
        fs.write_text(f"{folder}/{offset}.json", "\n".join(map(json.dumps, rows)))
    return spark.read.schema(_EXAMPLE_SCHEMA).json(folder)


def _generate_example(rng: random.Random, prose: Sequence[str]) -> dict:
    """Generate one or two sentences with one value each, either standalone or embedded in a passage."""
    passage_words = (
        rng.choice(prose).split()
        if prose
        else [generate_word(rng) for _ in range(rng.randrange(12))]
    )
    passage_words, templates = rng.choice([passage_words, []]), rng.choice(LANGUAGES)
    insert_index = rng.randint(0, len(passage_words))
    text = "".join(f"{word} " for word in passage_words[:insert_index])
    spans = []
    for topic in rng.choices(
        list(_TOPIC_WEIGHTS), list(_TOPIC_WEIGHTS.values()), k=rng.choice([1, 1, 1, 2])
    ):
        has_cue = rng.random() < 0.65
        before, after = (
            _generate_cued_sentence(topic, templates, rng).split("{}")
            if has_cue
            else _generate_neutral_context(templates, rng)
        )
        kind, value = _generate_topic_value(topic, has_cue, rng)
        # Adjacent digits merge with the value into one longer match, so only a shorter candidate is correct.
        if kind == "card" and rng.random() < 0.4:
            before += rng.choice(
                ["", generate_value("## | #### | ###############!", rng) + " "]
            )
            after = f" {generate_value('<month> 2# | ### | <year>', rng)}{after}"
        elif kind == "phone" and rng.random() < 0.02:
            after = f" {generate_value('24 | 7 | 9 | 10 | <year>', rng)} {generate_word(rng)}{after}"
        start = len(text + before)
        spans += (
            [{"kind": kind, "start": start, "end": start + len(value)}] if kind else []
        )
        text += before + value + after + rng.choice([" ", " ", ", ", "\n", "; "])
    text += " ".join(passage_words[insert_index:])
    return {
        "text": text.upper() if text.isascii() and rng.random() < 0.03 else text,
        "spans": spans,
    }


def _generate_cued_sentence(
    topic: str, templates: PhraseTemplates, rng: random.Random
) -> str:
    """Generate a sentence template with a cue for the topic, sometimes preceded by a random distractor label."""
    templates = templates if topic in templates.labels else LANGUAGES[0]
    if topic in templates.phrases and rng.random() < 0.5:
        sentence = rng.choice(choices(templates.phrases[topic]))
    else:
        sentence = rng.choice(choices(templates.frames)).replace(
            "{label}", rng.choice(choices(templates.labels[topic]))
        )
    if rng.random() < 0.15:
        return f"{rng.choice(choices(rng.choice(list(templates.labels.values()))))} {generate_word(rng)}? {sentence}"
    # Insert out-of-vocabulary words between the cue and the value.
    padding = "".join(
        f"{generate_word(rng)} " for _ in range(rng.choice([0, 0, 0, 0, 1, 2, 3]))
    )
    return sentence.replace(" {}", f" {padding}{{}}")


def _generate_neutral_context(
    templates: PhraseTemplates, rng: random.Random
) -> list[str]:
    """Generate the text before and after a value, with no cue for its topic."""
    frame = rng.choice(
        ["{}", "{}", "{}.", "({})", rng.choice(choices(templates.frames))]
    )
    return frame.replace("{label}", generate_word(rng)).split("{}")


def _generate_topic_value(
    topic: str, has_cue: bool, rng: random.Random
) -> tuple[str | None, str]:
    """Return the PII kind (``None`` for non-PII topics) and a generated value."""
    if topic in DISTINCTIVE_FORMATS:
        is_ambiguous = topic in AMBIGUOUS_FORMATS and rng.random() < (
            0.4 if has_cue else 0.02
        )
        return topic, generate_value(
            (AMBIGUOUS_FORMATS if is_ambiguous else DISTINCTIVE_FORMATS)[topic], rng
        )
    if topic == "code" and rng.random() < 0.5:
        formats = (
            DISTINCTIVE_FORMATS if has_cue and rng.random() < 0.3 else AMBIGUOUS_FORMATS
        )
        return None, re.sub("[+()]", "", generate_value(formats["phone"], rng))
    return None, generate_value(NON_PII_FORMATS[topic], rng)
