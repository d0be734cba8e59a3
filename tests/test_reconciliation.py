"""Tests for reconciling incomplete or conflicting sources: headerless sheets and three sources for one fuel price."""

from caderneta.basket.jobs import basket_headerless_recovery
from tests.support import collect_sorted_rows, make_sheet_rows, write_inputs


def test_headerless_sheet_uses_nearest_same_width_header_or_falls_back_to_capitals(
    spark, tmp_path, out_dir, store
):
    def make_export_rows(
        survey: str, year: int, width: int, city: str | None = None
    ) -> list[tuple]:
        header = [[None, *(f"{city} {i}" for i in range(1, width + 1))]] if city else []
        return make_sheet_rows(
            f"cesta_basica_{survey}_{year}_x.xls", *header, ["01", *["500.005"] * width]
        )

    rows = (
        make_export_rows("a", 2020, 10)
        + make_export_rows("a", 2019, 10, "Early")
        + make_export_rows("a", 2021, 10, "Late")
    )
    rows += (
        make_export_rows("b", 2020, 27)
        + make_export_rows("b", 2021, 10, "Narrow")
        + make_export_rows("c", 2020, 11)
        + make_export_rows("d", 2020, 3)
    )
    recovered_df = basket_headerless_recovery(
        spark, write_inputs(tmp_path, basket_sheet_rows=rows), out_dir
    )
    assert recovered_df.count() == 37
    assert collect_sorted_rows(
        recovered_df.filter("col_idx = 2"),
        "cidade",
        "linha_origem",
        "arquivo_referencia",
    ) == [
        ("Belém", -1, None),
        ("Early 2", -1, "cesta_basica_a_2019_x.xls"),
    ]
    assert collect_sorted_rows(store.read("basket_rescue_quarantine"), "reason") == [
        ("no_names",),
        ("no_value_row",),
    ]
