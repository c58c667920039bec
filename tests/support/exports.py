"""Write a directory of valid, synthetic CSV exports containing a single order."""

from pathlib import Path

from starmill.schema import SOURCES

RECORDS = {
    "categories": [" Luzes ,Lamps"],
    "customers": ['c1,b1,01037," São Tel ", ke ', "c1,b1,99999,Later,ZI"],
    "geolocation": ["01037,-20.5,-47,,KE", "01037,-21.5,NA,São Tel,ZI"],
    "order_items": ["o1,1,p1,s1,2023-01-09,10.50,2", "o1,2,p2,,,4.00"],
    "order_payments": ["o1,1,Credit_CARD,3,16.50"],
    "order_reviews": ['r1,o1,4,,"two\nlines",2023-01-12,2023-01-13 08:00'],
    "orders": [
        "o1,c1,delivered,2023-01-07 10:00:00,2023-01-07T11:00,,2023-01-10 09:00:00,2023-01-20"
    ],
    "products": ["p1,luzes,10,100,1,500,20,10,10", "p2,luzes,12,80,2,,20,10,10"],
    "sellers": ["s1,01037,Fivan,ke"],
}


def write_exports(output_dir: Path) -> Path:
    output_dir.mkdir()
    for name, records in RECORDS.items():
        (output_dir / f"shop_{name}.csv").write_text(
            "\n".join([",".join(SOURCES[name].columns), *records]) + "\n"
        )
    return output_dir
