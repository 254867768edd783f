"""Reading raw feed files: header binding by name, BOM, optional columns, line numbers."""

import os
import tempfile

from quaymart.plans.feed import file_verdicts
from quaymart.sources.feed import parse_feed_text, read_feed_csv, read_feed_text

HEADER = ("nomecondutor;idadecondutor;sexo;certificacao;nomebarco;tipobarco;capacidadeteu;cidade_origem;"
          "pais_origem;cidade_destino;pais_destino;datapartida;datachegada;taxa;numerocontentares;peso")


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_files_bind_by_their_own_header(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-", dir="/tmp")
    # Made-up feed files: one with a BOM and all columns, one without the optional ones and reordered.
    write(folder, "a.csv", "\ufeff" + HEADER + "\n"
          "Rui Lopes;40;M;Mestre;Aurora;Carga;500;Vigo;Espanha;FigueiraDaFoz;Portugal;28/06/2024;01/07/2024;1.234,50;4;12,5\n"
          "Eva Reis;35;F;Piloto;Cisne;Carga;;Cork;Irlanda;Lisboa;Portugal;;2/1/2024;12.50;x;1.234,5\n")
    short = [c for c in HEADER.split(";") if c not in ("numerocontentares", "peso")]
    short = short[1:] + short[:1]
    write(folder, "b.csv", ";".join(short) + "\n"
          "35;F;Piloto;Cisne;Carga;100;Cork;Irlanda;FigueiraDaFoz;Portugal;01/02/2024;03/02/2024;10,00;Eva Reis\n"
          "\n"
          "40;U;Mestre;Boreal;Tanque;;Vigo;Espanha;FigueiraDaFoz;Portugal;;2/1/2024;12.50;Rui Lopes\n")
    lines = read_feed_csv(spark, folder)
    rows = {(r["ficheiro"], r["linha"]): r for r in lines.collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 4)]
    a2 = rows[("a.csv", 2)]
    assert (a2["nomecondutor"], a2["taxa"], a2["peso"]) == ("Rui Lopes", "1.234,50", "12,5")
    assert rows[("a.csv", 3)]["capacidadeteu"] == ""
    b2 = rows[("b.csv", 2)]
    assert (b2["nomecondutor"], b2["idadecondutor"], b2["peso"], b2["numerocontentares"]) == ("Eva Reis", "35", None, None)
    assert rows[("b.csv", 4)]["nomebarco"] == "Boreal"
    assert sorted((r["ficheiro"], r["status"]) for r in file_verdicts(lines).collect()) == [
        ("a.csv", "accepted"), ("b.csv", "accepted")]
    assert {r["ficheiro"]: r["missing"] for r in parse_feed_text(read_feed_text(spark, folder).drop("registo"))[0].collect()} == {
        "a.csv": [], "b.csv": []}


def test_a_file_missing_a_required_column_is_named(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-", dir="/tmp")
    cols = [c for c in HEADER.split(";") if c not in ("sexo", "taxa")]
    write(folder, "c.csv", ";".join(cols) + "\n" + ";".join("x" for _ in cols) + "\n")
    headers, lines = parse_feed_text(read_feed_text(spark, folder).drop("registo"))
    assert [(r["ficheiro"], r["missing"]) for r in headers.collect()] == [("c.csv", ["sexo"])]
    assert [(r["status"], r["missing"], r["facts"]) for r in file_verdicts(lines, headers).collect()] == [
        ("refused", "sexo", 0)]


def test_columns_bind_at_any_width(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-", dir="/tmp")
    # A made-up file with thirty other columns before the known ones.
    others = ";".join(f"outra{i}" for i in range(30))
    write(folder, "d.csv", others + ";" + HEADER + "\n" + ";" * 30
          + "Rui Lopes;40;M;Mestre;Aurora;Carga;500;Vigo;Espanha;FigueiraDaFoz;Portugal;;01/07/2024;9,50;4;12,5\n")
    row = read_feed_csv(spark, folder).first()
    assert (row["nomecondutor"], row["taxa"], row["numerocontentares"], row["peso"]) == ("Rui Lopes", "9,50", "4", "12,5")


def test_quoted_fields_and_files_with_only_a_header(spark):
    # Made-up lines: a quoted separator, a doubled quote, an empty and a missing line.
    text = spark.createDataFrame(
        [("e.csv", 1, "\ufeff" + HEADER), ("e.csv", 2, None), ("e.csv", 3, ""),
         ("e.csv", 4, '"Lopes; Rui";40;M;"dito ""Mestre""";Aurora'), ("f.csv", 1, HEADER)],
        "ficheiro string, linha long, texto string")
    headers, lines = parse_feed_text(text)
    row, = lines.collect()
    assert (row["linha"], row["nomecondutor"], row["certificacao"], row["nomebarco"]) == (
        4, "Lopes; Rui", 'dito "Mestre"', "Aurora")
    assert sorted((r["ficheiro"], r["status"], r["lines"]) for r in file_verdicts(lines, headers).collect()) == [
        ("e.csv", "accepted", 1), ("f.csv", "accepted", 0)]


def test_quoted_line_breaks_stay_in_their_record_wherever_files_are_cut(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-", dir="/tmp")
    # Made-up records: names with line breaks, quotes, separators and carriage returns, and one very long field.
    names = ["Rui\nLopes", "Eva", 'dito "Mestre"\n;\n\n', "a\r\nb\rc", "\n" * 40, "x;y", '"', "long " * 3000, ""]
    records = [(n, str(i)) for i, n in enumerate(names * 3)]

    def quoted(field):
        return '"' + field.replace('"', '""') + '"' if any(c in field for c in ';"\n\r') else field

    text = "nomecondutor;idadecondutor\n" + "".join(f"{quoted(n)};{i}\n" for n, i in records)
    with open(os.path.join(folder, "g.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    write(folder, "h.csv", "idadecondutor;nomecondutor\r\n1;Ana\r\n2;Rita\r\n")
    want, line = [], 2
    for n, (name, age) in enumerate(records):
        want.append(("g.csv", n + 2, line, name, age))
        line += name.count("\n") + 1
    want += [("h.csv", 2, 2, "Ana", "1"), ("h.csv", 3, 3, "Rita", "2")]
    for size in ("64", "1000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            lines = parse_feed_text(read_feed_text(spark, folder))[1]
            got = lines.select("ficheiro", "registo", "linha", "nomecondutor", "idadecondutor").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(map(tuple, got)) == want
