"""Tests for license scanning on a synthetic file tree, with a pure-Python TF-IDF reference."""

import math
import random
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import corpus
from trailgrid.llm.license_scan import scan_licenses
from trailgrid.llm.license_templates import TEMPLATES


def make_license_notice(license_id, prefix=""):
    """Return the license's longest template, line-wrapped under a copyright header."""
    text = max((text for name, text in TEMPLATES if name == license_id), key=len)
    body = f"Copyright (c) 2020 Example Ltd.\nAll rights reserved.\n\n{textwrap.fill(text)}\n"
    return textwrap.indent(body, prefix, lambda _: True)


def files(spark, rows):
    return corpus.table(spark, rows, path=pa.string(), text=pa.string())


def test_inline_notice_overrides_nearest_license_file(spark):
    rng = random.Random(1)
    code = corpus.generate_text(rng, 300)
    long_text = corpus.generate_text(rng, 100_000)
    cases = [
        ("app/LICENSE", make_license_notice("MIT"), "MIT", "app/LICENSE"),
        ("app/main.py", code, "MIT", "app/LICENSE"),
        ("app/main.py", code, "MIT", "app/LICENSE"),
        ("./app//a/b/c/deep.py", None, "MIT", "app/LICENSE"),
        ("app/a/license.py", "my driving licence has expired", "MIT", "app/LICENSE"),
        (
            "app/own.py",
            make_license_notice("Apache-2.0", "# ") + code,
            "Apache-2.0",
            "app/own.py",
        ),
        ("app/own.py", "", "MIT", "app/LICENSE"),
        (
            "app/two.c",
            make_license_notice("BSD-2-Clause", " * ") + code,
            "BSD-2-Clause",
            "app/two.c",
        ),
        (
            "app/three.c",
            make_license_notice("BSD-3-Clause", "// ") + code,
            "BSD-3-Clause",
            "app/three.c",
        ),
        (
            "app/tag.rs",
            f"// SPDX-License-Identifier: MPL-2.0\n{code}",
            "MPL-2.0",
            "app/tag.rs",
        ),
        (
            "app/end.md",
            f"{long_text}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "app/end.md",
        ),
        (
            "app/lib/COPYING.txt",
            make_license_notice("GPL-3.0"),
            "GPL-3.0",
            "app/lib/COPYING.txt",
        ),
        ("app/lib/x/y.c", code, "GPL-3.0", "app/lib/COPYING.txt"),
        ("app/library/z.c", code, "MIT", "app/LICENSE"),
        ("app/odd/LICENCE.md", "ask us first", "NOASSERTION", "app/odd/LICENCE.md"),
        ("app/odd/z.c", code, "NOASSERTION", "app/odd/LICENCE.md"),
        ("tie/LICENSE-B", make_license_notice("ISC"), "ISC", "tie/LICENSE-B"),
        ("tie/LICENSE-A", make_license_notice("ISC"), "ISC", "tie/LICENSE-A"),
        ("tie/z.c", code, "ISC", "tie/LICENSE-A"),
        ("elsewhere/z.c", code, None, None),
        (None, "All rights reserved.", "LicenseRef-Proprietary", None),
        (None, None, None, None),
    ]
    files_df = corpus.with_conflicting_columns(
        files(spark, [case[:2] for case in cases])
    )
    records = corpus.collect_records(
        scan_licenses(files_df.withColumn("license", files_df.text))
    )
    corpus.assert_conflicting_columns_unchanged(records)
    assert Counter(
        (r["path"], r["license"], r["license_path"]) for r in records
    ) == Counter(
        (path, license_id, license_path) for path, _, license_id, license_path in cases
    )
    for record in records:
        origin = "file" if record["license_path"] == record["path"] else "directory"
        assert record["license_origin"] == (record["license"] and origin)


def test_similarity_matches_tfidf_cosine(spark):
    template = "license to share share alike"
    notice = "license to share freely"
    rows = [("LICENSE", notice), ("a/b", "to be or not to be"), ("c", "share it")]
    texts = [template, template, *(text for _, text in rows)]

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(6 / (1 + sum(term in t.split() for t in texts))))
            for term, count in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(notice).get(term, 0)
        for term, weight in compute_tfidf(template).items()
    )
    actual = scan_licenses(
        files(spark, rows), [("Z", template), ("A", template)], 0.3
    ).collect()
    assert [(row.license, row.license_similarity) for row in actual] == [
        ("A", pytest.approx(cosine))
    ] * 3


def test_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []
