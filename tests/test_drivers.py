"""Which driver members are one person, on small members made up for the test."""

from types import SimpleNamespace

from quaymart.plans.drivers import link_drivers

MEMBERS = [
    (1, "João Gonçalves", 40, "U", "Capitão"), (2, "JOAO  GONCALVES", 40, "M", "capitao"),
    (3, "joão gonçalves", 41, "M", "Capitão"),                        # another age
    (4, "Ana Sá", 30, "U", "Piloto"), (5, "ana sa", 30, "f", "Piloto"), (6, "Ana Sa", 30, "M", "Piloto"),
    (7, "Ana Sá", 30, "m", "Pil oto"), (8, "ANA SA", 30, None, "piloto"),
    (9, " ", 30, "M", "Piloto"), (10, "", 30, "M", "Piloto"), (11, None, 30, "M", "Piloto"),
    (12, "Rui", None, "M", "Piloto"), (13, "Rui", None, "M", "Piloto"),
]


def test_alike_members_are_one_person_unless_both_sexes_occur(spark):
    drivers = spark.createDataFrame(MEMBERS, "idcondutor long, nomecondutor string, idadecondutor int, sexo string, tipocertificado string")
    facts = spark.createDataFrame([(1,), (2,), (2,), (8,), (12,)], "condutor_idcondutor long")
    found = {r[0]: tuple(r[1:]) for r in link_drivers(SimpleNamespace(condutor=drivers, viagens=facts)).collect()}
    assert found == {
        1: (1, 2, 3), 2: (1, 2, 3), 3: (3, 1, 0), 4: (4, 2, 1), 8: (4, 2, 1), 5: (5, 1, 0), 6: (6, 2, 0), 7: (6, 2, 0),
        9: (9, 1, 0), 10: (10, 1, 0), 11: (11, 1, 0), 12: (12, 1, 1), 13: (13, 1, 0)}
