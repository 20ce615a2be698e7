"""The truncated and malformed documents in these tests are synthetic."""

from sparkprep.operators import parse
from tests import brute_force
from tests.support import assert_rows


def documents(table, texts):
    return table(enumerate(texts), "id int, `the.text` string")


def test_regex_parse_distinguishes_empty_group_from_no_match(table):
    df = documents(table, ["x k1=a\nb k2=c", "k3=", "none", None])
    parsed = parse.regex_parse(
        df, "the.text", "(?s)k([0-9])=(.*)", ["key", "rest"]
    ).drop("the.text")
    assert_rows(
        parsed,
        [
            (0, True, "1", "a\nb k2=c"),
            (1, True, "3", ""),
            (2, False, None, None),
            (3, False, None, None),
        ],
    )


def test_text_to_columns_treats_delimiter_as_literal(table):
    df = documents(table, ["a..c.d", " a", "", None])
    split = parse.text_to_columns(df, "the.text", ".", ["x", "y", "z"]).drop("the.text")
    assert_rows(
        split,
        [
            (0, "a", "", "c"),
            (1, " a", None, None),
            (2, "", None, None),
            (3, None, None, None),
        ],
    )


def test_text_to_rows_keeps_empty_tokens(table):
    tokens = parse.text_to_rows(documents(table, ["|a|a|", "", None]), "the.text", "|")
    assert_rows(tokens, [(0, 1, ""), (0, 2, "a"), (0, 3, "a"), (0, 4, ""), (1, 1, "")])


def test_json_parse_returns_no_partial_results_for_invalid_input(table):
    valid = '{"s": "x"}'
    texts = [
        valid[:-1],
        valid[:-3],
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        "{'s': 'x'}",
    ]
    texts += ['{"s": "x", "n": NaN}', '{"s": "x",}', "null", "7", "", " ", None]
    texts += [
        valid + suffix
        for suffix in ("]} junk", "]}", '],"z":[1', '],"z":[{}', f'],"values":[{valid}')
    ]
    parsed = parse.json_parse(documents(table, texts), "the.text", "s string, n int")
    assert_rows(parsed, [(doc_id, False, None, None) for doc_id in range(len(texts))])


def test_json_parse_nulls_only_fields_with_type_mismatch(table):
    texts = [
        ' {"s": "\\u00e9\\n", "n": 1, "l": [], "other": {}}\n',
        '{"n": 3000000000, "l": ["b", "a"]}',
    ]
    texts += ['{"n": "1", "s": ""}', '{"n": 1.5, "S": "x", "l": null}', "{}"]
    parsed = parse.json_parse(
        documents(table, texts), "the.text", "s string, n int, l array<string>"
    )
    valid_all_null = (True, None, None, None)
    assert_rows(
        parsed,
        [
            (0, True, "é\n", 1, []),
            (1, True, None, None, ["b", "a"]),
            (2, True, "", None, None),
            (3, *valid_all_null),
            (4, *valid_all_null),
        ],
    )


def test_xml_parse_matches_strict_parser(table):
    valid = '<all><g level="1">a</g></all>'
    texts = [
        '<all><g level="2"> a &amp; b </g><g/><g level=""> </g><g></g >'
        "<x><g>nested</g></x><g><![CDATA[<c>]]> d</g></all>",
        '<?xml version="1.0"?>\n<!-- <g>no</g> -->\n'
        '<root a="1">text<g>a<!-- c -->b</g><gg>no</gg></root >\n<!-- end -->\n',
        "<g><g>inner</g></g>",
        '<g level="1">the root itself</g>',
        "<all/>",
        "<all></all>",
        *(valid[:length] for length in range(len(valid))),
        *(valid + suffix for suffix in ("", "x", valid, "</all>", "<other/>")),
        "<all><g>a</g><g>&nbsp;</g></all>",
        "<all><g>a</g><x></y></all>",
        None,
        "<all><g><![CDATA[a</g>b<g>]]></g><g>a<b/>c</g><g level='>'>x<?pi <g>?>y</g><g><b>child</b></g></all>",
        *(
            f"<all><g>a{malformed}</g></all>"
            for malformed in (
                "<!-- a -- b -->",
                "&am<!-- -->p;",
                "<?xml version='1.0'?>",
            )
        ),
        *(
            valid.replace("</all>", end)
            for end in (
                "</all-root> junk",
                "</all><!-- -- -->",
                "</all><!-- --> x <!-- -->",
            )
        ),
    ]
    expected = [
        (doc_id, position, element.text, element.get("level") or None)
        for doc_id, text in enumerate(texts)
        if (root := brute_force.xml_root(text)) is not None
        for position, element in enumerate(root.findall("g"), 1)
    ]
    assert len(expected) == 12
    assert_rows(
        parse.xml_parse(
            documents(table, texts),
            "the.text",
            "g",
            {"name": "#text", "level": "@level"},
        ),
        expected,
    )
