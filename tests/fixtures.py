"""Hand-written inputs for the golden tests.  All text is made up for the tests."""

# A small dump: records that pass and records each filter rejects.
WIKI_PAGES = [
    "<page><title>Animalia</title><text>== Taxonavigation ==\n[[Chordata]] [[Arthropoda]]\n== Name ==\n[[Linnaeus]]</text></page>",
    "<page><title>Chordata</title><text>==Taxonavigation== [[Animalia]] [[Homo sapiens]] (see [[Aves]])</text></page>",
    "<page><title>Chordata</title><text>==Taxonavigation== [[Chordata]] [[]]</text></page>",
    "<page><title>Homo sapiens</title><text>==Taxonavigation== [[Chordata]]</text></page>",
    "<page><title>Fungi</title><text>=={{int:Taxonavigation}}== [[Animalia]] ===Taxonavigation=== [[Aves]]</text></page>",
    "<page><title>Old</title><title>Plantae</title><text>TAXONAVIGATION [[Fungi]] ==Name== [[Image:p.jpg|a leaf]]</text></page>",
    "<page><title>section</title><text>==Taxonavigation== [[Animalia]] [[unclosed</text></page>",
    "<page><title>Template:Aves</title><text>==Taxonavigation== [[Animalia]]</text></page>",
    "<page><title>Old Category:Birds</title><text>==Taxonavigation== [[Animalia]]</text></page>",
    "<page><title>Aves</title><text>==Taxonavigation== [[Chordata]] Linné</text></page>",
    "<page><title>Linnaeus</title><text>[[Animalia]]</text></page>",
    "<page><title></title><text>==Taxonavigation== [[Animalia]]</text></page>",
]

WIKI_DUMP = "<mediawiki>\n" + "\n".join(WIKI_PAGES) + "\n</mediawiki>\n"

EXPECTED_GRAPH = {
    "Animalia": (0.1, ["Arthropoda", "Arthropoda", "Chordata", "Chordata"]),
    "Chordata": (0.2, ["Animalia", "Chordata", "Homo_sapiens"]),
    "Fungi": (0.1, []),
    "Homo sapiens": (0.1, ["Chordata"]),
    "Plantae": (0.1, ["Fungi", "Image_p.jpg|a_leaf"]),
    "section": (0.1, ["Animalia"]),
}

# Scores after rounds 1, 2 and 50, from exact fractions of the recurrence.
EXPECTED_SCORES = {
    "Chordata": (1.841674167e-01, 1.123908076e-01, 3.316037738e-06),
    "Animalia": (1.416674167e-01, 5.218215556e-02, 2.327044026e-06),
    "Fungi": (4.250075e-02, 1.06875e-06, 1.06875e-06),
    "Homo sapiens": (7.5e-07, 7.5e-07, 7.5e-07),
    "Plantae": (7.5e-07, 7.5e-07, 7.5e-07),
    "section": (7.5e-07, 7.5e-07, 7.5e-07),
}
EXPECTED_LINK_ONLY_ROUND_50 = {
    "Arthropoda": 9.889937115e-07,
    "Homo_sapiens": 9.395440261e-07,
    "Image_p.jpg|a_leaf": 3.1875e-07,
}
EXPECTED_LINK_ONLY_ROUND_1 = {"Arthropoda": 4.25e-02, "Homo_sapiens": 5.666666667e-02, "Image_p.jpg|a_leaf": 4.25e-02}
TWO_PAGE_CYCLE_ROUND_50 = 3.457498755e-05
