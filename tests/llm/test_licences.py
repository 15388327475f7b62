from importlib.resources import files

from attrition.llm.licences import FULL_TEXTS, MIT_TEXT, find_licences, known_texts, licence_digests


def test_texts_are_found_in_any_spelling(spark, make_docs):
    docs = make_docs([
        (1, "Some page.\nLicensed under CC BY-NC 4.0."), (2, "Copyright (c) 2020 A. Person\n" + MIT_TEXT.upper()),
        (3, "released under the  M.I.T. licence"), (4, "RELEASED under the MIT Licence!"), (5, None), (6, ""),
        (7, "We talk about the MIT License here."), (8, "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved."),
        (9, "© 2021 Nobody\n\n"), (None, "MIT"), (1, "Creative Commons Attribution 4.0")])
    found = {(r.doc_id, r.line, r.licence) for r in find_licences(docs, licence_digests(spark, known_texts())).collect()}
    assert found == {(1, 2, "CC-BY-NC-4.0"), (2, 0, "MIT"), (2, 2, "MIT"), (4, 0, "MIT"), (8, 1, "GPL-3.0"),
                     (8, 2, "all-rights-reserved"), (None, 0, "MIT"), (1, 0, "CC-BY-4.0")}


def test_no_documents(spark, make_docs):
    assert find_licences(make_docs([(1, "x")]).limit(0), licence_digests(spark, known_texts())).count() == 0


def test_full_texts_are_found_with_and_without_title_and_in_any_line_width(spark, make_docs):
    folder = files("attrition.llm") / "licence_texts"
    texts = {"MIT": MIT_TEXT} | {name: (folder / f"{name}.txt").read_text("utf-8") for name in FULL_TEXTS}
    rows, want = [], set()
    for licence, text in texts.items():
        untitled = text.strip().split("\n\n", 1)[1]
        paragraphs = untitled.split("\n\n")
        owner, body = (paragraphs[:1], paragraphs[1:]) if "<owner>" in text else ([], paragraphs)
        narrow = "\n\n".join([*owner, *("\n".join(p.split()) if "Copyright (C)" not in p and "Copyright [" not in p else p for p in body)])
        for form in (text, untitled, narrow):
            want.add((len(rows), licence))
            rows.append((len(rows), form.replace("<year> <owner>", "2020 A. Person")))
    found = find_licences(make_docs(rows), licence_digests(spark, known_texts())).where("line = 0")
    assert {(r.doc_id, r.licence) for r in found.collect()} == want
