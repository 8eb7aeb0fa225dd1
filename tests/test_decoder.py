"""The decoder step: raw files to decoder text, one call per document, errors kept."""

from __future__ import annotations

import json
import os

from docflow.operators import documents, records
from docflow.session import new_run_dir
from docflow.sources import files


def test_decode_documents(spark):
    def stub_decoder(data: bytes) -> str:
        # Made up for the test: "decodes" a file whose bytes are the table markup itself.
        if data.startswith(b"%broken"):
            raise ValueError("unreadable file")
        return json.dumps({"document": {"elements": [{"type": "table", "content": data.decode("utf-8")}]}})

    folder = new_run_dir(spark, "decoder-test")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    samples = {
        "1_March17th_March23rd_2025.pdf": b"<table><tr><td>Worker</td><td>W1</td></tr></table>",
        "2_scan.pdf": b"%broken",
        "3_empty.pdf": b"",
        "notes.txt": b"<table><tr><td>a</td><td>b</td></tr></table>",
    }
    for name, data in samples.items():
        with open(os.path.join(local, name), "wb") as f:
            f.write(data)
    decoded = files.decode_documents(files.read_documents(spark, folder, "*.pdf"), stub_decoder)
    rows = {r.path.rsplit("/", 1)[1]: r for r in decoded.collect()}
    assert set(rows) == {"1_March17th_March23rd_2025.pdf", "2_scan.pdf", "3_empty.pdf"}
    assert rows["2_scan.pdf"].parsed_content is None and "unreadable file" in rows["2_scan.pdf"].decode_error
    assert rows["3_empty.pdf"].length == 0
    recs = records.extract_records(documents.document_pairs(decoded)).collect()
    assert [(r.filename, dict(r.fields)) for r in recs] == [("1_March17th_March23rd_2025.pdf", {"Worker": "W1"})]
