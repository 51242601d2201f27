"""Reading raw CSV report files and ingesting them end to end."""

import os
import tempfile

from cropgap import schemas
from cropgap.operators import ingest
from cropgap.sources.report_csv import read_report_csv, report_lines
from cropgap.sources.tables import ReportInputs

# A made-up report file: preamble lines, a header row, padded and grouped
# numbers, missing markers, junk and a crop name with a comma inside quotes.
REPORT = """Seasonal price and arrival report,,,,,,
,,,Kharif,,Rabi,
Group,Commodity,MSP,Price,Arrival,Price,Arrival
Cereals, Wheat ,"2,000",-,-,"2,500",400
Cereals,Maize,2000,1800,100,2200,300
Oil Seeds,"Sesame(White,Black)",8000,12000,"1,000",9000,nan
Fibre Crops,Cotton,6000,6000,200,6100,0
Others,Copra,10000,10500,50,12d,10
Pulses,Lentil,-,7000,10,7100,20
Pulses,,5000,5100,10,-,-
"""


def test_csv_report_to_observations(spark):
    folder = tempfile.mkdtemp(prefix="reports-")
    with open(os.path.join(folder, "r.csv"), "w", encoding="utf-8") as fh:
        fh.write(REPORT)
    lines = read_report_csv(spark, folder)
    assert lines.count() == 10
    row4 = lines.where("line_no = 4").first()
    assert (row4.crop, row4.msp, row4.rabi_price) == (" Wheat ", "2,000", "2,500")
    assert lines.where("line_no = 6").first().crop == "Sesame(White,Black)"
    manifest = spark.createDataFrame([("r.csv", "2021-22", None)], schemas.REPORT_MANIFEST)
    cats = spark.createDataFrame([("Wheat", "Cereal"), ("Maize", "Cereal"), ("Cotton", "Cash"),
                                  ("Sesame(White,Black)", "Oil Seed")], schemas.CROP_CATEGORIES)
    diesel = spark.createDataFrame([("2021-22", 90.0)], schemas.DIESEL_PRICES)
    obs = ingest.observations(ReportInputs(lines, manifest, cats, diesel))
    got = sorted((r.crop, r.season, r.broker_margin_pct) for r in obs.collect())
    assert got == [("Copra", "Kharif", 5.0), ("Cotton", "Kharif", 0.0), ("Maize", "Kharif", -10.0),
                   ("Maize", "Rabi", 10.0), ("Sesame(White,Black)", "Kharif", 50.0),
                   ("Wheat", "Rabi", 25.0)]


def test_line_breaks_between_quote_marks_end_no_record(spark):
    """Made-up texts with wrapped names, doubled quote marks, empty lines and an open quote mark."""
    texts = [("a.csv", 'Title,,,,,,\r\nCereals,"Wheat\n(hard, ""durum"")",2000,1,2,3,4\n\nPulses,"",,,,5,6\nx,"\n",1,,,,'),
             ("b.csv", 'Cereals,"never closed\nMaize,1,2\n'), ("c.csv", ""), ("d.csv", None), ("e.csv", "x,y" + "z" * 200_000 + ',"' + "\n" * 50_000 + '"\nlast,')]
    found = {(r.file_name, r.line_no): (r.category, r.crop, r.msp, r.rabi_arrival) for r in report_lines(
        spark.createDataFrame(texts, "file_name string, text string")).collect()}
    assert found.pop(("b.csv", 1))[0] == "Cereals"
    assert found.pop(("e.csv", 1)) == ("x", "y" + "z" * 200_000, "\n" * 50_000, None)
    assert found == {("a.csv", 1): ("Title", None, None, None), ("a.csv", 2): ("Cereals", 'Wheat\n(hard, "durum")', "2000", "4"),
                     ("a.csv", 4): ("Pulses", "", None, "6"), ("a.csv", 5): ("x", "\n", "1", None), ("e.csv", 2): ("last", None, None, None)}
