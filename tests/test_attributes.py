import pytest

from kithlink.operators import attributes
from kithlink.operators.graph import node_table
from kithlink.schema import ATTRIBUTES, INPUT_TABLES
from tests.support import rows


@pytest.fixture
def attribute_rows(spark):
    value_lists = [[1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 4, None, 0, 7], [1, 2, 3, 4, 5, 6]]
    records = [("n", node, values) for node, values in enumerate(value_lists)]
    return spark.createDataFrame(records * 2, INPUT_TABLES["attribute_rows"])


def test_strict_validation_error_includes_row_and_width(attribute_rows):
    with pytest.raises(ValueError, match="row 2 of network 'n' has width 6"):
        attributes.validate_attribute_rows(attribute_rows, strict=True)


def test_strict_validation_reports_null_value_without_raising(attribute_rows):
    errors_df = attributes.validate_attribute_rows(
        attribute_rows.filter("node_id < 2"), strict=True
    )
    assert rows(errors_df) == [("n", 1, 7, 1, "null_value")]


def test_projects_single_attribute_by_name(attribute_rows):
    dorms_df = attributes.attribute_partition(
        attributes.expand_attributes(attribute_rows), "dorm"
    )
    assert rows(dorms_df) == [("n", 0, "dorm", 5), ("n", 1, "dorm", None)]


def test_unknown_attribute_error_lists_valid_names(attribute_rows):
    with pytest.raises(KeyError, match=f"'age'.*{', '.join(ATTRIBUTES)}"):
        attributes.attribute_partition(
            attributes.expand_attributes(attribute_rows), "age"
        )


def test_missing_attributes_are_exported_as_null(spark):
    nodes_df = spark.createDataFrame(
        [("n", 3, 0)], "network string, node_id bigint, gender bigint"
    )
    assert rows(node_table(nodes_df)) == [
        ("n", "3", None, 0, None, None, None, None, None)
    ]
