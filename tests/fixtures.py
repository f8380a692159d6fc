"""Small inputs built by the tests, with the edge cases the stored tables rarely hold.

All rows are made up for the tests.
"""

A_CSV = """#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION
AAA,F,20110111095959999,1,50.00,1,0,B
AAA,F,20110111100000000,3,101.00,1,0,B
AAA,F,20110111100000000,2,100.00,1,0,S
AAA,F,20110111100200000,4,99.50,1,0,S
AAA,F,20110111100459999,6,102.25,1,0,B
AAA,F,20110111100459999,5,103.00,1,0,B

AAA,F,20110111100500000,7,104.00,1,0,B
AAA,F,20110111180000000,8,105.00,1,0,S
AAA,F,20110111180000001,9,999.00,1,0,S
AAA,F,20110112100100000,10,106.00,1,0,B
"""

B_CSV = """#PRICE_DEAL,ID_DEAL,SYMBOL,MOMENT
-2.00,11,AAAB,20110111100030000
-1.00,12,AAAB,20110111100040000
"""

GOLDEN_CANDLE_LINES = [
    "AAA,20110111100000000,100.0,103.0,99.5,102.3",
    "AAA,20110111100500000,104.0,104.0,104.0,104.0",
    "AAA,20110111180000000,105.0,105.0,105.0,105.0",
    "AAA,20110112100000000,106.0,106.0,106.0,106.0",
    "AAAB,20110111100000000,-2.0,-1.0,-2.0,-1.0",
]

# Closes per bucket for three symbols at one width; None means no candle.
THREE_SYMBOL_CLOSES = {
    "X": {1: 100.0, 2: 110.0, 3: 500.0, 9: 99.0, 10: 108.9, 11: 98.01},
    "Y": {1: 50.0, 2: 60.0, 4: 7.0, 9: 48.0, 10: 48.0, 11: 48.0},
    "Z": {1: 10.0, 2: 10.0, 9: 10.0, 10: 10.0, 11: 10.0},
}

SMALL_A = [(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0), (2, 0, 0.0001)]
SMALL_B = [(0, 0, 2.0), (0, 1, 1.0), (1, 0, -1.0), (1, 2, 0.5)]
SMALL_PRODUCT_LINES = {"C\t0\t1\t1.000", "C\t0\t2\t1.000", "C\t1\t0\t-3.000", "C\t1\t2\t1.500",
               "C\t2\t0\t0.000", "C\t2\t1\t0.000"}


def write_files(folder, files):
    """Write ``{relative path: text}`` under ``folder``."""
    import os

    for rel, text in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
