"""Line numbers of text files that are cut into many splits."""

from __future__ import annotations

from haplospark.sources.bim import parse_bim
from haplospark.sources.text_files import load_genotype_files, read_lines


def test_numbers_follow_the_file_across_splits(spark, tmp_path):
    """Made-up files with mixed line ends, empty, repeated and very long lines."""
    ends = ["\n", "\r\n", "\n", "\r"]
    texts = {"a.bgl.phased": "".join(f"M m{i % 97} {'A ' * (i % 300)}{ends[i % 4]}" for i in range(4000)) + "last",
             "b.bim": "\n\n6\tid\t0\t5\tA\tG\n", "empty.bim": "", "one.bim": "x" * 50_000}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    small = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "100"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        found = read_lines(spark, str(tmp_path)).collect()
    finally:
        for key in small:
            spark.conf.unset(key)
    expected = []
    for name, text in texts.items():
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        expected += [(name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_loaded_lines_feed_the_parsers(spark, tmp_path):
    for source, name in (("panel_bim", "p.bim"), ("target_bim", "t.bim")):
        (tmp_path / source).mkdir()
        (tmp_path / source / name).write_text("6 chr6:5:A:G 0 5 A G\n6\tchr6:9:C:T\t0\t9\tC\tT\n")
    lines = load_genotype_files(spark, {s: str(tmp_path / s) for s in ("panel_bim", "target_bim")})
    assert {(r.source, r.file, r.ord) for r in lines.collect()} == {
        (s, f, i) for s, f in (("panel_bim", "p.bim"), ("target_bim", "t.bim")) for i in (0, 1)}
    variants = parse_bim(lines.filter("source = 'panel_bim'")).orderBy("ord").collect()
    assert [(v.pos, v.a2) for v in variants] == [(5, "G"), (9, "T")]
