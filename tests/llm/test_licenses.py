import random
import re
from collections import Counter

import pytest

from forecourt.llm.license_templates import LicenseTemplate
from forecourt.llm.licenses import find_license_blocks, scan_licenses
from tests.llm.support import collect_by_id, make_corpus_df, generate_text


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_license_block_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_text(n_tokens: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / (rank + 1) for rank in range(30)], k=n_tokens)
        )

    strides = {
        sample_text(n_tokens): stride
        for n_tokens, stride in [
            (1, 4),
            (3, 4),
            (4, 4),
            (5, 8),
            (8, 8),
            (13, 16),
            (20, 32),
        ]
    }
    texts = [sample_text(rng.randrange(150)) for _ in range(60)]
    expected = []
    for doc_id, tokens in enumerate(map(str.split, texts)):
        for template, stride in strides.items():
            template_tokens = set(template.split())
            for start in range(0, len(tokens), stride):
                block = tokens[start : start + 2 * stride]
                if (
                    containment := len(template_tokens & set(block))
                    / len(template_tokens)
                ) >= threshold:
                    expected.append(
                        (
                            doc_id,
                            start,
                            start + len(block),
                            "label",
                            template,
                            containment,
                        )
                    )
    templates = tuple(
        LicenseTemplate("label", "family", template) for template in strides
    )
    actual = find_license_blocks(
        make_corpus_df(spark, enumerate(texts)), templates, threshold
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected) and len(expected) > 100


def test_notices_are_labelled_even_when_reworded_or_wrapped(spark):
    notices = {
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under CC BY 4.0. All rights\nreserved.": "all-rights-reserved,cc-by",
        "Use and redistribution in binary and source forms, with or\nwithout changes, are permitted provided that "
        "the following conditions are met": "bsd",
        "It is licensed under the GNU Lesser General Public License.": "gpl,lgpl",
        "Released under the usual license.": "",
    }
    texts = [
        f"{generate_text(offset, offset)} {notice} {generate_text(1, 9)}"
        for offset in range(8)
        for notice in notices
    ]
    actual = collect_by_id(scan_licenses(make_corpus_df(spark, enumerate(texts))))
    assert [actual[doc_id].labels for doc_id in range(len(texts))] == list(
        notices.values()
    ) * 8
    assert (
        0.9 <= actual[2].score < 1
        and actual[3].base_labels == "gpl"
        and actual[4].score == 0
    )


def test_phrase_matching_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000) + " MIT_License"
    rows = [
        (1, None),
        (2, ""),
        (3, "ends in mit"),
        (3, "license first"),
        (4, "MİT license, mit license"),
        (5, long_text),
    ]
    rows += [(None, "An APACHE-license;\nmit license, mit license")] * 2
    assert (
        len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", long_text.lower()))
        == 100_002
    )
    no_match = (0, None, None, "", "", 0.0)
    assert Counter(
        map(tuple, scan_licenses(make_corpus_df(spark, rows)).collect())
    ) == Counter(
        [
            (1, 0, *no_match),
            (2, 0, *no_match),
            (3, 3, *no_match),
            (3, 2, *no_match),
            (4, 3, *no_match),
        ]
        + [(5, 100_002, 1, 100_000, 100_000, "mit", "mit", 1.0)]
        + [(None, 7, 3, 1, 5, "apache,mit", "apache,mit", 1.0)] * 2
    )
