"""Stream entry points read a table stored as one file or as a folder of parts."""

from __future__ import annotations

import os
import shutil

from seatplan.plans import queries
from tests.compare import diff


def test_folder_of_parts_and_single_file_give_the_same_stream(spark, data_root, fresh_dir):
    source = os.path.join(data_root, "sf0.001")
    parted = os.path.join(fresh_dir, "tables")
    os.makedirs(parted)
    # Registrations as a folder of three part files; the school dimension as one file.
    regs = spark.read.parquet(os.path.join(source, "registration_records.parquet"))
    regs.repartition(3).write.parquet(os.path.join(parted, "registration_records.parquet"))
    shutil.copy(os.path.join(source, "school_programs.parquet"), os.path.join(parted, "school_programs.parquet"))
    from_parts = queries.new_students_stream(spark, parted).collect()
    from_file = queries.new_students_stream(spark, source).collect()
    assert len(from_parts) == len(from_file) > 0
    assert not diff(from_parts, from_file)


def test_a_replaced_table_file_gives_the_batch_result(spark, fresh_dir):
    import glob
    import os

    from seatplan.plans import queries

    def put(name, rows, schema):
        folder = f"{fresh_dir}/{name}-{len(os.listdir(fresh_dir))}.new"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
        os.replace(glob.glob(f"{folder}/part-*.parquet")[0], f"{fresh_dir}/{name}.parquet")

    roster = "student_number long, school_name string, grade_level long, year string"
    answer = (
        "response_id long, student_id long, student_name string, grade string, program_id long, "
        "student_returning string, school_attending string, submitted_at timestamp"
    )
    put("roster_rows", [(i, "AAA", 1, "26-27") for i in range(3)], roster)
    put("budget_rows", [(1.0, 10, "AAA", 1, "26-27")], "grade double, budgeted_enrollment long, school string, program_id long, year string")
    put("intent_responses", [(1, 99, "A", "K", 1, "Yes", None, None)], answer)
    counted = lambda: [(r.student_count, r.budgeted_enrollment) for r in queries.capacity_report_stream(spark, fresh_dir).collect()]
    assert counted() == counted() == [(3, 10)]
    assert queries.intent_counts_stream(spark, fresh_dir).collect() == []
    put("roster_rows", [(i, "AAA", 1, "26-27") for i in range(7)], roster)
    assert counted() == [(7, 10)]
    put("budget_rows", [(1.0, 20, "AAA", 1, "26-27")], "grade double, budgeted_enrollment long, school string, program_id long, year string")
    assert counted() == [(7, 20)]
