"""Test that added payload fields are parsed according to their JSON type."""

from haulhouse.functions import payloads
from haulhouse.layers.bronze import added_columns
from tests.builders import create_df
from tests.comparing import collect_sorted_rows


def test_tags_strings_only_in_requested_fields(spark):
    df = create_df(
        spark, "text string", [('{"value":{"code":"T1","note":"7","tonnes":7}}',)]
    )
    tagged_df = df.select(
        payloads._tag_field_strings("text", ["note", "tonnes"]).alias("text")
    )
    assert collect_sorted_rows(tagged_df) == [
        ("""{"'value":{"code":"T1","'note":"'7","'tonnes":7}}""",)
    ]


def test_added_fields_preserve_types_regardless_of_json_formatting(spark):
    # The payloads are synthetic test data.
    cases = {
        '"tonnes":7,"note":"7"': (7.0, "7"),
        '"tonnes":"7","note":7': (None, None),
        '"tonnes" :\n 1e1 , "note"\t: ""': (10.0, ""),
        '"note":"tonnes","tonnes":1': (1.0, "tonnes"),
        '"code":"note","note":"value"': (None, "value"),
        '"note":"a","note":"\'b"': (None, "'b"),
        '"note":{"note":"a"},"tonnes":["tonnes"]': (None, None),
        r'"note":"\"tonnes\":\"","tonnes":2': (2.0, '"tonnes":"'),
    }
    rows = [(i, '{"value":{%s}}' % fields) for i, fields in enumerate(cases)]
    columns = added_columns({"tonnes": "number", "note": "string"})
    parsed_df = create_df(spark, "place int, raw_payload string", rows).withColumns(
        columns
    )
    assert [
        row[1:] for row in collect_sorted_rows(parsed_df, "place", *columns)
    ] == list(cases.values())
