import pytest

from ledgerhop import sqltext
from ledgerhop.plans import views
from tests.support import assert_same_rows

VIEW_JOBS = {
    "dim_produit": views.product_dimension,
    "dim_fournisseur": views.supplier_dimension,
    "fact_ventes": views.sales_fact,
    "fact_ventes_mysql": views.sales_fact_mysql,
    "fact_achats": views.purchase_fact,
}


@pytest.mark.parametrize("name", ["fact_ventes", "fact_achats"])
def test_view_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(VIEW_JOBS[name](spark, odd), sqltext.statement(name), odd)
