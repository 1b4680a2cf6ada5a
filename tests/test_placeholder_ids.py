"""Matching records with the placeholder id to the real facility, on made-up rows."""

from curaflow.operators.quality import placeholder_id_matches


def test_placeholder_id_matches(spark):
    rows = [(" fac00000", "Clinic", "1 Main St", "Austin"), ("FAC00000", "clinic\u00a0", "1 main st", "AUSTIN"),
            ("FAC00007", "Clinic", "1 Main St", "Austin"), ("fac00007 ", "Clinic", "1 Main St", "Austin"),
            ("X1", "Clinic", "1 Main St", "Austin"), (None, "Clinic", "1 Main St", "Austin"),
            ("FAC00000", "Lab", "2 Elm St", "Reno"), ("FAC00001", "Lab", "2 Elm St", "Reno"), ("FAC00002", "Lab", "2 Elm St", "Reno"),
            ("FAC00000", "Alone", "3 Oak St", "Reno"), ("FAC00000", "No city", "4 Oak St", " "), ("FAC00003", "Other", "5 Oak St", "Reno")]
    bronze = spark.createDataFrame([(i, n, (a, c)) for i, n, a, c in rows],
                                   "facility_id string, facility_name string, location struct<address: string, city: string>")
    assert sorted(map(tuple, placeholder_id_matches(bronze).collect())) == [
        ("ALONE", "3 OAK ST", "RENO", 1, 0, None), ("CLINIC", "1 MAIN ST", "AUSTIN", 2, 1, "FAC00007"),
        ("LAB", "2 ELM ST", "RENO", 1, 2, None)]
