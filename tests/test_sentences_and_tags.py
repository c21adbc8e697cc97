import os

import pytest

from reviewlens.operators import sentences as sn
from reviewlens.operators import tags
from reviewlens.plans.tag_index import read_index_files, tag_index_frame, write_index
from reviewlens.sources import photos


def test_sentence_owner_weights_and_last_review(spark):
    df = spark.createDataFrame([
        ("1", "p", "5", "Great tune. Loud."), ("2", "p", "4", "Great tune"),
        ("3", "p", "1", "Great tune."), ("4", None, "5", "Great tune.")],
        "review_id string, product_id string, star_rating string, review_body string")
    owners = {(r.sentiment, r.sentence): (r.owner_id, r.n_occurrences, r.n_reviews)
              for r in sn.sentence_owner(sn.class_sentences(df)).collect()}
    assert owners[("positive", "Great tune")] == ("2", 2, 2)
    assert owners[("positive", " Loud")] == ("1", 1, 1)
    assert owners[("positive", "")] == ("1", 1, 1)
    assert owners[("negative", "Great tune")] == ("3", 1, 1)


def test_shared_sentences_need_two_reviews(spark):
    df = spark.createDataFrame([("1", "Nice. Nice. odd"), ("1", "Nice."), ("2", " nice. Nice"),
                                ("3", None)], "review_id string, review_body string")
    got = {r.sentence: (r.n_reviews, r.n_occurrences)
           for r in sn.shared_sentences(df).collect()}
    assert got == {"Nice": (2, 4)}


def test_sentence_tokens(spark):
    df = spark.createDataFrame([("1", " Big  band. ok")], "review_id string, review_body string")
    rows = [tuple(r) for r in sn.sentence_tokens(df).orderBy("pos").collect()]
    assert rows == [("1", 0, ["Big  band"], ["Big", "band"]), ("1", 1, [" ok"], ["ok"])]


def lines_frame(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


# Photo lines below are made up for the tests.
GOOD = "3000000001\tx@N01\t{}\t2010-01-02 03:04:05\t.abc\t7"


def test_postings_format_and_owner_order(spark):
    lines = lines_frame(spark, [
        "3000000001\ta\tx x\t2010-01-02 03:04:05\tp\t1",
        "3000000002\tb\tx\t2010-01-02 03:04:05\tp\t1"])
    index = {r.tag: r.postings for r in tag_index_frame(lines).collect()}
    assert index == {"x": "a=2, b=1,"}


def test_malformed_photo_lines_are_dropped_with_reasons(spark):
    lines = lines_frame(spark, [
        "1\ta\tt\t2010-01-02 03:04:05\tp",
        "1\ta\tt\t2010-01-02 03:04:05\tp\t1\textra",
        "1\ta\tt\t2010-01-02 03:04:05\tp\t",
        "1\t  \tt\t2010-01-02 03:04:05\tp\t1",
        "",
        "1\ta\t\t2010-01-02 03:04:05\tp\t1",
        "  1\tb\tu\t0000-00-00 00:00:00\t\t3 \r"])
    bad = sorted(tuple(r)[:1] + tuple(r)[2:] for r in photos.malformed_photo_lines(lines).collect())
    assert bad == [(0, 5, "fields"), (1, 7, "fields"), (2, 5, "fields"), (3, 6, "owner"),
                   (4, 1, "fields")]
    assert tags.tag_occurrences(lines).where("line_id = 5").count() == 0
    parsed = {r.line_id: r for r in photos.read_photos(lines).collect()}
    assert parsed[5].tags == [] and parsed[5].owner == "a"
    assert (parsed[6].photo_id, parsed[6].place_id, parsed[6].accuracy) == (1, None, 3)
    assert parsed[6].date_taken is None


def test_read_photos_types_and_bad_values(spark):
    lines = lines_frame(spark, [
        "5000000000\t12@N05\tone  two　one\t2011-12-31 23:59:59\t.Abc123\t16",
        "x12\t12@N05\t\t0000-00-00 00:00:00\tplace\tsixteen",
        "5000000001\t 12@N05 \tz\t2011-02-30 10:00:00\t\t3"])
    rows = {r.line_id: r for r in photos.read_photos(lines).collect()}
    assert rows[0].photo_id == 5000000000 and rows[0].tags == ["one", "two", "one"]
    assert str(rows[0].date_taken) == "2011-12-31 23:59:59" and rows[0].accuracy == 16
    assert rows[0].place_id == ".Abc123"
    assert rows[1].photo_id is None and rows[1].date_taken is None and rows[1].accuracy is None
    assert rows[2].owner == "12@N05" and rows[2].date_taken is None and rows[2].place_id is None


def test_index_files_partition_tags_and_sort_lines(spark, tmp_path):
    lines = lines_frame(spark, [GOOD.format(" ".join(f"t{i}" for i in range(j, j + 30)))
                                for j in range(0, 200, 7)])
    index = tag_index_frame(lines)
    out = str(tmp_path / "index")
    write_index(lines, out)
    with pytest.raises(Exception):
        write_index(lines, out)
    parts = [f"{n}/{f}" for n in os.listdir(out) for f in os.listdir(os.path.join(out, n)) if f.startswith("part-")]
    assert len(parts) == 3
    written = read_index_files(spark, out).collect()
    assert len(written) == index.count()
    by_file = {}
    for r in written:
        by_file.setdefault(r.file_no, []).append(r.line.split("\t")[0])
    for file_no, file_tags in by_file.items():
        with open(os.path.join(out, sorted(parts)[file_no])) as fh:
            in_file = [line.split("\t")[0] for line in fh.read().splitlines()]
        assert in_file == sorted(in_file) and sorted(in_file) == sorted(file_tags)
    all_tags = [t for ts in by_file.values() for t in ts]
    assert len(all_tags) == len(set(all_tags))


def test_owner_summary_and_frequency(spark):
    lines = lines_frame(spark, [
        "1\ta\tx y x\td\tp\t1", "1\ta\tx y x\td\tp\t1", "2\tb\t\td\tp\t1"])
    summary = {r.owner: tuple(r)[1:] for r in tags.owner_tag_summary(
        photos.valid_photo_lines(lines)).collect()}
    assert summary == {"a": (2, 6, 2), "b": (1, 0, 0)}
    freq = {r.tag: tuple(r)[1:] for r in tags.tag_frequency(photos.valid_photo_lines(lines)).collect()}
    assert freq == {"x": (4, 1, 2), "y": (2, 1, 2)}


def test_chunked_postings_equal_one_global_sort(spark):
    owners = ["a", "ab", "abc", "abd", "b", "Z", "é", "1", "10", "100", "ab c", "aa", "a0", "中文"]
    rows = [("t", o, i + 1) for i, o in enumerate(owners)] + [("u", "x", 3)]
    counts = spark.createDataFrame(rows, "tag string, owner string, n long")
    for prefix in (1, 2, 3):
        got = {r.tag: r.postings for r in tags.format_postings(counts, prefix).collect()}
        want = ", ".join(f"{o}={owners.index(o) + 1}" for o in sorted(owners)) + ","
        assert got == {"t": want, "u": "x=3,"}


def test_job_reruns_return_one_copy_of_the_index(spark):
    from compare import tables_dir
    from reviewlens.plans import tag_index as ti
    first = ti.write_tag_index(spark, tables_dir("sf0.001"))
    second = ti.write_tag_index(spark, tables_dir("sf0.001"))
    rows = sorted(tuple(r) for r in second.collect())
    assert rows == sorted(tuple(r) for r in first.collect())
    assert len(rows) == len({r[0] for r in rows})
