"""Loading OSM XML; the extract is made up for the test."""

from railcheck.plans.load import load_osm_xml

EXTRACT = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6" generator="hand">
  <bounds minlat="46" minlon="7" maxlat="48" maxlon="9"/>
  <node id="1" version="1" timestamp="2024-01-01T00:00:00Z" lat="47.1" lon="8.1"/>
  <node id="2" version="1" timestamp="2024-01-01T00:00:00Z" lat="47.2" lon="8.2"/>
  <node id="2" version="2" timestamp="2024-02-01T00:00:00Z" lat="47.25" lon="8.25"/>
  <node id="3" version="1" timestamp="2024-01-01T00:00:00Z" lat="47.3" lon="8.3">
    <tag k="railway" v="station"/>
    <tag k="name" v=" A &amp; &quot;B&quot; &lt;x&gt;&#10;C "/>
  </node>
  <node id="4" version="1" lat="95" lon="8.3"><tag k="railway" v="halt"/><tag k="name" v=""/></node>
  <way id="10" version="3" timestamp="2024-01-01T00:00:00Z">
    <nd ref="1"/>
    <nd ref="2"/>
    <tag k="railway" v="tram"/>
  </way>
  <way id="11" version="1"><nd ref="1"/><nd ref="99"/><tag k="railway" v="rail"/></way>
  <way id="12" version="1"><nd ref="1"/><nd/><nd ref="2"/><tag k="railway" v="rail"/></way>
  <way id="13" version="1"><nd ref="1"/><nd ref="3"/><tag k="highway" v="path"/></way>
  <way id="14" version="1"/>
  <relation id="20" version="1"><member type="way" ref="10" role=""/></relation>
</osm>
"""


def test_osm_xml_load(spark, tmp_path):
    (tmp_path / "extract.osm").write_text(EXTRACT)
    rows = load_osm_xml(spark, str(tmp_path / "extract.osm"), str(tmp_path / "out")).collect()
    found = {(r.table_name, r.osm_id): (r.railway_type, r.name, r.geom and [tuple(p) for p in r.geom]) for r in rows}
    assert len(rows) == len(found)
    assert found == {
        ("segments", 10): ("tram", None, [(8.1, 47.1), (8.25, 47.25)]),
        ("stations", 3): (None, ' A & "B" <x>\nC ', [(8.3, 47.3)]),
        ("stations", 4): (None, "", None),
    }
