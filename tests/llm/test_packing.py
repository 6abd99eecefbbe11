import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from magnetide.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from magnetide.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import make_df

WORD_BPE_FILE = "word_bpe_49k.json"


def load_reference_encoder(name: str = WORD_BPE_FILE):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_and_validate(segments: list, limits: SequenceLimits) -> tuple[dict, float]:
    """Validate all sequence limits and return each document's reassembled token IDs and the padding ratio."""
    ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (
            segment.start == len(ids_by_doc[segment.doc_id])
            and 4 * segment.length == len(segment.ids) > 0
        )
        ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        assert (
            segment.offset + segment.length <= limits.tokens
            and segment.doc_tokens == len(ids_by_doc[segment.doc_id])
        )
        sequences[segment.sequence_id].append(segment)
    assert max(map(len, sequences.values())) <= limits.segments
    assert (
        max(
            sum(segment.loss_tokens for segment in sequence)
            for sequence in sequences.values()
        )
        <= limits.loss_tokens
    )
    return ids_by_doc, 1 - sum(map(len, ids_by_doc.values())) / (
        len(sequences) * limits.tokens
    )


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_encoder_with_small_cache_matches_reference_tokenizer(name):
    rng = random.Random(6)
    reference_encode = load_reference_encoder(name)
    encoder = TextEncoder(
        resolve_tokenizer_path(name).read_text(encoding="utf-8"), cached_words=16
    )
    fragments = [*" \n\t ́\x1c'sΣİ.,1", "<|endoftext|>", "word", "It's", "  "]
    for _ in range(40):
        texts = [
            prose(rng, 30),
            "".join(rng.choices(fragments, k=40)),
            rng.choice(EDGE_CASE_TEXTS) or "",
        ]
        ids, counts = encoder.encode([text.encode() for text in texts])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == list(map(reference_encode, texts))


def test_packing_round_trips_documents_with_low_padding(spark):
    rng = random.Random(7)
    reference_encode = load_reference_encoder()
    texts = [prose(rng, rng.choice([3, 330, 340])) for _ in range(900)] + [
        *EDGE_CASE_TEXTS,
        prose(rng, 60_000),
    ]
    segments = pack_examples(
        create_documents_df(spark, texts),
        resolve_tokenizer_path(WORD_BPE_FILE),
        end_id=1,
    ).collect()
    ids_by_doc, padding_ratio = unpack_and_validate(segments, SequenceLimits())
    assert ids_by_doc == {
        n: [*reference_encode(text), 1] for n, text in enumerate(texts)
    }
    assert padding_ratio < 0.015


def test_packs_instruction_examples_within_limits_without_splitting(spark):
    rng = random.Random(8)
    reference_encode = load_reference_encoder()
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=100)
    # Synthetic prompts and responses.
    rows = [
        (n, prose(rng, rng.randrange(20)), prose(rng, rng.randrange(15)))
        for n in range(500)
    ] + [(500, None, None)]
    examples = make_df(spark, "doc_id bigint, ask string, text string", rows)
    packed_df = pack_examples(
        examples,
        resolve_tokenizer_path(WORD_BPE_FILE),
        end_id=1,
        limits=limits,
        max_padding=1,
        prompt="ask",
    )
    segments = packed_df.collect()
    assert unpack_and_validate(segments, limits)[0] == {
        n: [*reference_encode(prompt), *reference_encode(text), 1]
        for n, prompt, text in rows
    }
    assert sorted((s.doc_id, s.loss_tokens) for s in segments) == [
        (n, len(reference_encode(text)) + 1) for n, _, text in rows
    ]
    for sequence in assemble_sequences(packed_df, tokens=256).collect():
        sequence_segments = sorted(
            (s.offset, bytes(s.ids))
            for s in segments
            if s.sequence_id == sequence.sequence_id
        )
        assert sequence.ids == b"".join(ids for _, ids in sequence_segments).ljust(
            1024, b"\0"
        )


def test_dot_product_heuristic_pairs_complementary_examples():
    lengths = np.full(40, 50)
    prompt_lengths = np.repeat([45, 5], 20)
    placements = list(
        fill_sequences(
            lengths,
            prompt_lengths,
            SequenceLimits(tokens=100, segments=4, loss_tokens=50),
            max_padding=1,
        )
    )
    assert len({sequence for sequence, _, _ in placements}) == 20


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string, prompt string, id int",
        [(None, "a", "b", 1)] * 3,
    )
    segments = pack_examples(
        docs, resolve_tokenizer_path(WORD_BPE_FILE), end_id=1
    ).collect()
    assert [(segment.doc_id, segment.length) for segment in segments] == [(None, 2)] * 3
    assert (
        pack_examples(
            docs.limit(0), resolve_tokenizer_path(WORD_BPE_FILE), end_id=1
        ).collect()
        == []
    )
