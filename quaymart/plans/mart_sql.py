"""The same jobs written as plain SQL over views named after the source tables.

These statements restate what each job returns in standard SQL (as run by
DuckDB), independently of the DataFrame plans, so that the two can be
compared on the same tables.  Views expected: ``viagem``, ``localizacao``,
``barco``, ``empresabarco``, ``condutor``, ``taxas``, ``contentores``,
``feed`` and ``viagens_extra``.  Numbering that the jobs do with a
distributed sort is done here with ``row_number()``; that is fine for a
check on small tables, and it is exactly what the jobs avoid at scale.
"""

from __future__ import annotations

# -------------------------------------------------------------- building blocks

_INTEGER = "'^ *[+-]?[0-9]+ *$'"
_AMOUNT = r"'^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'"


def _dmy(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"AND split_part({col}, '/', 3) <> '0000' "
            f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END")


def _int(col: str) -> str:
    return f"CASE WHEN regexp_matches(coalesce({col}, ''), {_INTEGER}) THEN TRY_CAST(trim({col}) AS INTEGER) END"


def _fee_usd(col: str) -> str:
    cleaned = f"replace(replace(coalesce({col}, ''), '.', ''), ',', '.')"
    return (f"coalesce(CASE WHEN regexp_matches({cleaned}, {_AMOUNT}) "
            f"THEN TRY_CAST(trim({cleaned}) AS DECIMAL(20,4)) END, CAST(0 AS DECIMAL(20,4)))")


def _weight(col: str) -> str:
    cleaned = f"replace(coalesce({col}, ''), ',', '.')"
    return (f"round(coalesce(CASE WHEN regexp_matches({cleaned}, {_AMOUNT}) "
            f"THEN TRY_CAST(trim({cleaned}) AS DECIMAL(24,4)) END, CAST(0 AS DECIMAL(24,4))), 2)")


_FEED_FIELDS = ["nomecondutor", "idadecondutor", "sexo", "certificacao", "nomebarco", "tipobarco",
                "capacidadeteu", "cidade_origem", "pais_origem", "cidade_destino", "pais_destino",
                "datapartida", "datachegada", "taxa", "numerocontentares", "peso"]

ERP_CTES = """
port AS (
  SELECT idlocalizacao FROM localizacao
  WHERE lower(cidade) LIKE '%figfoz%' AND lower(pais) = 'portugal'),
qual AS (
  SELECT * FROM viagem
  WHERE strip_accents(lower(status)) = 'concluida'
    AND localizacao_idlocalizacao1 IN (SELECT idlocalizacao FROM port)),
d_date AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS idtempo, d AS datacompleta,
         CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semestre,
         CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, CAST(day(d) AS INTEGER) AS dia
  FROM (SELECT DISTINCT datachegada AS d FROM qual WHERE datachegada IS NOT NULL)),
d_type AS (
  SELECT CAST(row_number() OVER (ORDER BY t NULLS LAST) AS BIGINT) AS idtipoviagem, t AS descricaotipoviagem
  FROM (SELECT DISTINCT tipoviagem AS t FROM viagem)),
d_origin AS (
  SELECT idlocalizacao AS idorigem, 'Porto - ' || cidade || ' - ' || pais AS nomeporto, pais
  FROM localizacao
  WHERE idlocalizacao IN (SELECT localizacao_idlocalizacao FROM viagem
                          WHERE localizacao_idlocalizacao1 IN (SELECT idlocalizacao FROM port))),
d_ship AS (
  SELECT idbarco, nomebarco, CAST(coalesce(round(tamanhobarco, 2), 0) AS DECIMAL(10,2)) AS tamanhobarco,
         paisbarco, tipobarco, capacidadeteu FROM barco),
d_company AS (
  SELECT idempresabarco, nomeempresabarco, paisempresabarco AS paisempresa,
         emailempresabarco AS emailempresa FROM empresabarco),
d_driver AS (
  SELECT idcondutor, nomecondutor, idadecondutor, 'U' AS sexo, certificacao AS tipocertificado FROM condutor),
fees AS (
  SELECT viagem_idviagem AS idviagem, count(*) AS fee_rows, sum(valor) AS fee_sum
  FROM taxas WHERE viagem_idviagem IS NOT NULL GROUP BY 1),
boxes AS (
  SELECT viagem_idviagem AS idviagem, count(*) AS container_rows,
         count(DISTINCT idcontentor) AS container_count, sum(pesocontentor) AS weight_sum
  FROM contentores WHERE viagem_idviagem IS NOT NULL GROUP BY 1),
children AS (
  SELECT q.idviagem,
         CAST(coalesce(f.fee_rows, 0) AS BIGINT) AS fee_rows,
         CAST(coalesce(f.fee_sum, 0) AS DECIMAL(22,2)) AS fee_sum,
         CAST(coalesce(b.container_rows, 0) AS BIGINT) AS container_rows,
         CAST(coalesce(b.container_count, 0) AS BIGINT) AS container_count,
         CAST(coalesce(b.weight_sum, 0) AS DECIMAL(22,2)) AS weight_sum
  FROM qual q LEFT JOIN fees f USING (idviagem) LEFT JOIN boxes b USING (idviagem)),
measures AS (
  SELECT idviagem, CAST(round(fee_sum * 0.86, 2) AS DECIMAL(12,2)) AS receita_eur,
         CAST(container_count AS INTEGER) AS num_cont, CAST(weight_sum AS DECIMAL(12,2)) AS peso_total
  FROM children),
measures_written AS (
  SELECT q.idviagem,
         CAST(round(coalesce(sum(t.valor), 0) * 0.86, 2) AS DECIMAL(12,2)) AS receita_eur,
         CAST(count(DISTINCT c.idcontentor) AS INTEGER) AS num_cont,
         CAST(coalesce(sum(c.pesocontentor), 0) AS DECIMAL(12,2)) AS peso_total
  FROM qual q
  LEFT JOIN taxas t ON t.viagem_idviagem = q.idviagem
  LEFT JOIN contentores c ON c.viagem_idviagem = q.idviagem
  GROUP BY q.idviagem),
vcomp AS (
  SELECT q.*, b.empresabarco_idempresabarco AS owner FROM qual q JOIN barco b ON q.barco_idbarco = b.idbarco)
"""


def _staged(measures: str) -> str:
    return f"""
  SELECT v.barco_idbarco AS fk_barco, v.localizacao_idlocalizacao AS fk_origem,
         v.condutor_idcondutor AS fk_condutor, v.owner AS fk_empresa,
         coalesce(dt.idtempo, -1) AS fk_tempo, coalesce(ty.idtipoviagem, -1) AS fk_tipo,
         v.idviagem AS dd_id_viagem, m.receita_eur, m.num_cont, m.peso_total,
         CAST(v.datachegada - v.datapartida AS INTEGER) AS dias_viagem, 1 AS contagem
  FROM vcomp v
  LEFT JOIN {measures} m USING (idviagem)
  LEFT JOIN d_date dt ON dt.datacompleta = v.datachegada
  LEFT JOIN d_type ty ON ty.descricaotipoviagem IS NOT DISTINCT FROM v.tipoviagem"""


def _erp_facts(measures: str) -> str:
    return f"""
staged AS ({_staged(measures)}),
erp_viagens AS (
  SELECT CAST(row_number() OVER (ORDER BY dd_id_viagem) AS BIGINT) AS idviagens,
         CAST(receita_eur AS DECIMAL(20,2)) AS receitataxas, num_cont AS numcontentores,
         CAST(peso_total AS DECIMAL(20,2)) AS teutotal, contagem AS contagemviagens, dias_viagem AS numdias,
         fk_tempo AS tempo_idtempo, fk_origem AS localizacaoorigem_idorigem, fk_tipo AS tipoviagem_idtipoviagem,
         fk_empresa AS empresabarco_idempresabarco, fk_condutor AS condutor_idcondutor, fk_barco AS barco_idbarco
  FROM staged)"""


def _feed_ctes(per_file_origins: bool) -> str:
    blank = ", ".join(f"coalesce({c}, '') AS {c}" for c in _FEED_FIELDS)
    if per_file_origins:
        origins = """
o_first AS (
  SELECT ficheiro AS o_file, cidade_origem AS o_city, pais_origem AS o_country, min(ord) AS first
  FROM keyed GROUP BY 1, 2, 3),
o_new AS (
  SELECT (SELECT coalesce(max(idorigem), 0) FROM d_origin) + row_number() OVER (ORDER BY first) AS idorigem,
         'Porto - ' || o_city || ' - ' || o_country AS nomeporto, o_country AS pais,
         o_file AS ficheiro, o_city, o_country
  FROM o_first),
o_index AS (SELECT ficheiro AS k_file, o_city AS k_city, o_country AS k_country, idorigem FROM o_new),
"""
        origin_join = ("LEFT JOIN o_index oi ON oi.k_file = k.ficheiro AND oi.k_city = k.cidade_origem "
                       "AND oi.k_country = k.pais_origem")
    else:
        origins = """
o_first AS (SELECT porto, pais_origem, min(ord) AS first FROM keyed GROUP BY 1, 2),
o_new AS (
  SELECT (SELECT coalesce(max(idorigem), 0) FROM d_origin) + row_number() OVER (ORDER BY first) AS idorigem,
         porto AS nomeporto, pais_origem AS pais
  FROM o_first f
  WHERE NOT EXISTS (SELECT 1 FROM d_origin d WHERE d.nomeporto = f.porto AND d.pais = f.pais_origem)),
o_index AS (
  SELECT nomeporto AS k_label, pais AS k_country, max(idorigem) AS idorigem
  FROM (SELECT idorigem, nomeporto, pais FROM d_origin UNION ALL SELECT idorigem, nomeporto, pais FROM o_new)
  GROUP BY 1, 2),
"""
        origin_join = "LEFT JOIN o_index oi ON oi.k_label = k.porto AND oi.k_country = k.pais_origem"
    return f"""
lines AS (SELECT ficheiro, linha, {blank} FROM feed),
kept AS (SELECT * FROM lines WHERE contains(cidade_destino, 'Figueira') AND pais_destino = 'Portugal'),
rejects AS (
  SELECT ficheiro, linha, 'idadecondutor' AS reason, idadecondutor AS value FROM kept
  WHERE NOT regexp_matches(idadecondutor, {_INTEGER})
  UNION ALL
  SELECT ficheiro, linha, 'capacidadeteu' AS reason, capacidadeteu AS value FROM kept
  WHERE capacidadeteu <> '' AND NOT regexp_matches(capacidadeteu, {_INTEGER})),
accepted AS (SELECT * FROM kept WHERE ficheiro NOT IN (SELECT ficheiro FROM rejects)),
keyed AS (
  SELECT *, row_number() OVER (ORDER BY ficheiro, linha) AS ord,
         {_int('idadecondutor')} AS idade,
         CASE WHEN capacidadeteu = '' THEN 0 ELSE {_int('capacidadeteu')} END AS capacidade,
         'Porto - ' || cidade_origem || ' - ' || pais_origem AS porto,
         {_dmy('datachegada')} AS chegada, {_dmy('datapartida')} AS partida
  FROM accepted),
c_default AS (
  SELECT CASE WHEN (SELECT count(*) FROM keyed) = 0 THEN NULL
              ELSE coalesce((SELECT max(idempresabarco) FROM d_company
                             WHERE nomeempresabarco = 'Empresa Desconhecida' AND paisempresa = 'N/A'
                               AND emailempresa = 'N/A'),
                            (SELECT coalesce(max(idempresabarco), 0) + 1 FROM d_company)) END AS id,
         (SELECT count(*) FROM d_company WHERE nomeempresabarco = 'Empresa Desconhecida'
            AND paisempresa = 'N/A' AND emailempresa = 'N/A') > 0 AS present),
t_default AS (
  SELECT CASE WHEN (SELECT count(*) FROM keyed) = 0 THEN NULL
              ELSE coalesce((SELECT max(idtipoviagem) FROM d_type WHERE descricaotipoviagem = 'Viagem CSV'),
                            (SELECT coalesce(max(idtipoviagem), 0) + 1 FROM d_type)) END AS id,
         (SELECT count(*) FROM d_type WHERE descricaotipoviagem = 'Viagem CSV') > 0 AS present),
dr_first AS (SELECT nomecondutor, idade, sexo, certificacao, min(ord) AS first FROM keyed GROUP BY 1, 2, 3, 4),
dr_new AS (
  SELECT (SELECT coalesce(max(idcondutor), 0) FROM d_driver) + row_number() OVER (ORDER BY first) AS idcondutor,
         nomecondutor, idade AS idadecondutor, sexo, certificacao AS tipocertificado
  FROM dr_first f
  WHERE NOT EXISTS (SELECT 1 FROM d_driver d WHERE d.nomecondutor = f.nomecondutor
                    AND d.idadecondutor = f.idade AND d.sexo = f.sexo AND d.tipocertificado = f.certificacao)),
dr_index AS (
  SELECT nomecondutor AS k_name, idadecondutor AS k_age, sexo AS k_sex, tipocertificado AS k_cert,
         max(idcondutor) AS idcondutor
  FROM (SELECT * FROM d_driver UNION ALL SELECT * FROM dr_new) GROUP BY 1, 2, 3, 4),
sh_first AS (SELECT nomebarco, tipobarco, capacidade, min(ord) AS first FROM keyed GROUP BY 1, 2, 3),
sh_new AS (
  SELECT (SELECT coalesce(max(idbarco), 0) FROM d_ship) + row_number() OVER (ORDER BY first) AS idbarco,
         nomebarco, CAST(0 AS DECIMAL(10,2)) AS tamanhobarco, 'Desconhecido' AS paisbarco, tipobarco,
         capacidade AS capacidadeteu
  FROM sh_first f
  WHERE NOT EXISTS (SELECT 1 FROM d_ship d WHERE d.nomebarco = f.nomebarco AND d.tipobarco = f.tipobarco
                    AND d.capacidadeteu = f.capacidade)),
sh_index AS (
  SELECT nomebarco AS k_name, tipobarco AS k_type, capacidadeteu AS k_cap, max(idbarco) AS idbarco
  FROM (SELECT * FROM d_ship UNION ALL SELECT * FROM sh_new) GROUP BY 1, 2, 3),
{origins}
dt_first AS (SELECT chegada, min(ord) AS first FROM keyed WHERE chegada IS NOT NULL GROUP BY 1),
dt_new AS (
  SELECT (SELECT coalesce(max(idtempo), 0) FROM d_date) + row_number() OVER (ORDER BY first) AS idtempo,
         chegada AS datacompleta, CASE WHEN month(chegada) <= 6 THEN 1 ELSE 2 END AS semestre,
         CAST(year(chegada) AS INTEGER) AS ano, CAST(month(chegada) AS INTEGER) AS mes,
         CAST(day(chegada) AS INTEGER) AS dia
  FROM dt_first f WHERE NOT EXISTS (SELECT 1 FROM d_date d WHERE d.datacompleta = f.chegada)),
dt_index AS (SELECT datacompleta AS k_date, idtempo FROM d_date UNION ALL SELECT datacompleta, idtempo FROM dt_new),
feed_viagens AS (
  SELECT CAST((SELECT count(*) FROM erp_viagens) + row_number() OVER (ORDER BY k.ficheiro, k.linha) AS BIGINT)
           AS idviagens,
         CAST(round({_fee_usd('k.taxa')} * 0.86, 2) AS DECIMAL(20,2)) AS receitataxas,
         coalesce({_int('k.numerocontentares')}, 0) AS numcontentores,
         CAST({_weight('k.peso')} AS DECIMAL(20,2)) AS teutotal,
         1 AS contagemviagens,
         CAST(coalesce(k.chegada - k.partida, 0) AS INTEGER) AS numdias,
         CAST(dx.idtempo AS BIGINT) AS tempo_idtempo, CAST(oi.idorigem AS BIGINT) AS localizacaoorigem_idorigem,
         CAST((SELECT id FROM t_default) AS BIGINT) AS tipoviagem_idtipoviagem,
         CAST((SELECT id FROM c_default) AS BIGINT) AS empresabarco_idempresabarco,
         CAST(di.idcondutor AS BIGINT) AS condutor_idcondutor, CAST(si.idbarco AS BIGINT) AS barco_idbarco
  FROM keyed k
  LEFT JOIN dt_index dx ON dx.k_date = k.chegada
  {origin_join}
  LEFT JOIN dr_index di ON di.k_name = k.nomecondutor AND di.k_age = k.idade AND di.k_sex = k.sexo
                       AND di.k_cert = k.certificacao
  LEFT JOIN sh_index si ON si.k_name = k.nomebarco AND si.k_type = k.tipobarco AND si.k_cap = k.capacidade
  WHERE k.chegada IS NOT NULL),
s_viagens AS (SELECT * FROM erp_viagens UNION ALL SELECT * FROM feed_viagens),
s_tempo AS (SELECT * FROM d_date UNION ALL SELECT idtempo, datacompleta, semestre, ano, mes, dia FROM dt_new),
s_origem AS (SELECT * FROM d_origin UNION ALL SELECT idorigem, nomeporto, pais FROM o_new),
s_barco AS (SELECT * FROM d_ship UNION ALL SELECT * FROM sh_new),
s_condutor AS (SELECT * FROM d_driver UNION ALL SELECT * FROM dr_new),
s_empresa AS (
  SELECT * FROM d_company
  UNION ALL SELECT id, 'Empresa Desconhecida', 'N/A', 'N/A' FROM c_default WHERE id IS NOT NULL AND NOT present),
s_tipo AS (
  SELECT * FROM d_type
  UNION ALL SELECT id, 'Viagem CSV' FROM t_default WHERE id IS NOT NULL AND NOT present)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts if p.strip()) + "\n"


STAR = _with(ERP_CTES, _erp_facts("measures"), _feed_ctes(False))
STAR_AS_WRITTEN = _with(ERP_CTES, _erp_facts("measures_written"), _feed_ctes(True))
ERP = _with(ERP_CTES)

_MEASURES = """CAST(sum(receitataxas) AS DECIMAL(20,2)) AS receitataxas,
  CAST(sum(numcontentores) AS BIGINT) AS numcontentores, CAST(sum(teutotal) AS DECIMAL(20,2)) AS teutotal,
  CAST(sum(contagemviagens) AS BIGINT) AS contagemviagens, CAST(sum(numdias) AS BIGINT) AS numdias,
  count(*) AS contagem_viagens"""

_FACT_COLS = """idviagens, CAST(receitataxas AS DECIMAL(10,2)) AS receitataxas, numcontentores,
  CAST(teutotal AS DECIMAL(10,2)) AS teutotal, contagemviagens, numdias, tempo_idtempo,
  localizacaoorigem_idorigem, tipoviagem_idtipoviagem, empresabarco_idempresabarco, condutor_idcondutor,
  barco_idbarco"""

# ------------------------------------------------------------------ statements

LABEL_PORTS = """SELECT idlocalizacao, 'Porto - ' || cidade || ' - ' || pais AS nomeporto, pais FROM localizacao"""

CALENDAR_ATTRIBUTES = """
SELECT d AS datacompleta, CAST(day(d) AS INTEGER) AS dia, CAST(month(d) AS INTEGER) AS mes,
       CAST(year(d) AS INTEGER) AS ano, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semestre,
       strftime(d, '%Y-%m-%d') AS texto
FROM (SELECT DISTINCT datachegada AS d FROM viagem WHERE datachegada IS NOT NULL)"""

COMPLETED_ARRIVALS = ERP + "SELECT * FROM qual"
VOYAGE_DURATION = ERP + "SELECT idviagem, CAST(datachegada - datapartida AS INTEGER) AS numdias FROM qual"
ERP_NULL_DATE_BLOCKERS = ERP + """SELECT idviagem, datapartida, datachegada FROM qual
WHERE barco_idbarco IN (SELECT idbarco FROM barco) AND (datapartida IS NULL OR datachegada IS NULL)"""
DIM_SHIP = ERP + "SELECT * FROM d_ship"
DIM_COMPANY = ERP + "SELECT * FROM d_company"
DIM_DRIVER = ERP + "SELECT * FROM d_driver"
DIM_ORIGIN = ERP + "SELECT * FROM d_origin"
DIM_VOYAGE_TYPE = ERP + "SELECT * FROM d_type"
DIM_DATE = ERP + "SELECT * FROM d_date"
VOYAGE_COMPANY = ERP + "SELECT idviagem, barco_idbarco, owner AS empresabarco_idempresabarco FROM vcomp"
VOYAGE_CHILDREN = ERP + "SELECT * FROM children"
VOYAGE_MEASURES = ERP + "SELECT * FROM measures"
VOYAGE_MEASURES_AS_WRITTEN = ERP + "SELECT * FROM measures_written"
ERP_FACTS = ERP + _staged("measures")
ERP_FACTS_AS_WRITTEN = ERP + _staged("measures_written")
VOYAGE_FANOUT_REPORT = ERP + """
SELECT c.idviagem, c.fee_rows, c.container_rows, m.receita_eur, w.receita_eur AS receita_eur_as_written,
       m.peso_total, w.peso_total AS peso_total_as_written
FROM children c JOIN measures m USING (idviagem) JOIN measures_written w USING (idviagem)
WHERE c.idviagem IN (SELECT idviagem FROM vcomp)
  AND (m.receita_eur <> w.receita_eur OR m.peso_total <> w.peso_total)"""
LOOKUP_KEY = ERP + """
SELECT v.idviagem, coalesce(dt.idtempo, -1) AS id_tempo, coalesce(ty.idtipoviagem, -1) AS id_tipo
FROM viagem v LEFT JOIN d_date dt ON dt.datacompleta = v.datachegada
LEFT JOIN d_type ty ON ty.descricaotipoviagem IS NOT DISTINCT FROM v.tipoviagem"""
NEW_MEMBERS = ERP + """
SELECT barco_idbarco, count(*) AS voyages FROM qual
WHERE barco_idbarco IS NOT NULL AND barco_idbarco NOT IN (SELECT idbarco FROM d_ship) GROUP BY 1"""
NATURAL_KEY_INDEX = ERP + """
SELECT nomebarco, tipobarco, capacidadeteu, max(idbarco) AS idbarco, count(*) AS members
FROM d_ship GROUP BY 1, 2, 3"""
DUPLICATE_NATURAL_KEYS = ERP + """
SELECT 'barco' AS dimension, idbarco AS member_id,
       max(idbarco) OVER (PARTITION BY nomebarco, tipobarco, capacidadeteu) AS kept_id,
       count(*) OVER (PARTITION BY nomebarco, tipobarco, capacidadeteu) AS sharers FROM d_ship
QUALIFY sharers > 1
UNION ALL
SELECT 'condutor', idcondutor, max(idcondutor) OVER w, count(*) OVER w FROM d_driver
WINDOW w AS (PARTITION BY nomecondutor, idadecondutor, sexo, tipocertificado) QUALIFY count(*) OVER w > 1
UNION ALL
SELECT 'empresabarco', idempresabarco, max(idempresabarco) OVER w, count(*) OVER w FROM d_company
WINDOW w AS (PARTITION BY nomeempresabarco, paisempresa, emailempresa) QUALIFY count(*) OVER w > 1
UNION ALL
SELECT 'localizacaoorigem', idorigem, max(idorigem) OVER w, count(*) OVER w FROM d_origin
WINDOW w AS (PARTITION BY nomeporto, pais) QUALIFY count(*) OVER w > 1"""
KEY_HIGH_WATER = ERP + """
SELECT 'barco' AS dimension, coalesce(max(idbarco), 0) AS max_id FROM d_ship
UNION ALL SELECT 'condutor', coalesce(max(idcondutor), 0) FROM d_driver
UNION ALL SELECT 'empresabarco', coalesce(max(idempresabarco), 0) FROM d_company
UNION ALL SELECT 'localizacaoorigem', coalesce(max(idorigem), 0) FROM d_origin
UNION ALL SELECT 'tempo', coalesce(max(idtempo), 0) FROM d_date
UNION ALL SELECT 'tipoviagem', coalesce(max(idtipoviagem), 0) FROM d_type"""
STAGE_SNAPSHOT = ERP + """
SELECT 'stg_barco' AS staging_table, count(*) AS rows FROM d_ship
UNION ALL SELECT 'stg_localizacao', count(*) FROM d_origin
UNION ALL SELECT 'stg_empresa', count(*) FROM d_company
UNION ALL SELECT 'stg_condutor', count(*) FROM d_driver
UNION ALL SELECT 'stg_tipo_viagem', count(*) FROM d_type
UNION ALL SELECT 'stg_tempo', count(*) FROM d_date
UNION ALL SELECT 'stg_fact_viagens', count(*) FROM vcomp"""
ERP_SCAN = """
SELECT 'viagem' AS source_table, count(*) AS rows, 9 AS cols FROM viagem
UNION ALL SELECT 'localizacao', count(*), 3 FROM localizacao
UNION ALL SELECT 'barco', count(*), 7 FROM barco
UNION ALL SELECT 'empresabarco', count(*), 4 FROM empresabarco
UNION ALL SELECT 'condutor', count(*), 4 FROM condutor
UNION ALL SELECT 'taxas', count(*), 2 FROM taxas
UNION ALL SELECT 'contentores', count(*), 3 FROM contentores"""
LOAD_ERP = _with(ERP_CTES, _erp_facts("measures")) + f"SELECT {_FACT_COLS} FROM erp_viagens"

# ---------------------------------------------------------------- feed

FEED_SCAN = f"""
SELECT ficheiro, linha, row_number() OVER (ORDER BY ficheiro, linha) AS order_no,
       {", ".join(f"coalesce({c}, '') AS {c}" for c in _FEED_FIELDS)}
FROM feed"""
PARSE_FEED_DATES = f"""
SELECT ficheiro, linha, {_dmy('datachegada')} AS datachegada, {_dmy('datapartida')} AS datapartida FROM feed"""
PARSE_FEED_AMOUNTS = f"""
SELECT ficheiro, linha, {_fee_usd('taxa')} AS fee_usd,
       CAST(round({_fee_usd('taxa')} * 0.86, 2) AS DECIMAL(10,2)) AS receitataxas FROM feed"""
PARSE_FEED_QUANTITIES = f"""
SELECT ficheiro, linha, coalesce({_int('numerocontentares')}, 0) AS numcontentores,
       CAST({_weight('peso')} AS DECIMAL(10,2)) AS teutotal FROM feed"""
FEED_DESTINATION_FILTER = STAR + "SELECT ficheiro, linha, cidade_destino, pais_destino FROM kept"
FEED_REJECTS = STAR + "SELECT * FROM rejects"
FEED_FILE_AUDIT = STAR + f"""
SELECT l.ficheiro, count(*) AS lines,
       count(*) FILTER (WHERE contains(cidade_destino, 'Figueira') AND pais_destino = 'Portugal') AS kept_lines,
       (SELECT count(*) FROM rejects r WHERE r.ficheiro = l.ficheiro) AS reject_rows,
       (SELECT count(*) FROM rejects r WHERE r.ficheiro = l.ficheiro) = 0 AS accepted,
       CASE WHEN (SELECT count(*) FROM rejects r WHERE r.ficheiro = l.ficheiro) = 0 THEN
         count(*) FILTER (WHERE contains(cidade_destino, 'Figueira') AND pais_destino = 'Portugal'
                          AND {_dmy('datachegada')} IS NOT NULL) ELSE 0 END AS facts,
       CASE WHEN (SELECT count(*) FROM rejects r WHERE r.ficheiro = l.ficheiro) = 0 THEN
         count(*) FILTER (WHERE contains(cidade_destino, 'Figueira') AND pais_destino = 'Portugal'
                          AND {_dmy('datachegada')} IS NULL) ELSE 0 END AS bad_dates
FROM lines l GROUP BY l.ficheiro"""
MATCH_NATURAL_KEY = STAR + f"""
SELECT k.ficheiro, k.linha, i.idbarco
FROM (SELECT ficheiro, linha, nomebarco, tipobarco,
             CASE WHEN capacidadeteu = '' THEN 0 ELSE {_int('capacidadeteu')} END AS cap
      FROM kept WHERE capacidadeteu = '' OR regexp_matches(capacidadeteu, {_INTEGER})) k
LEFT JOIN (SELECT nomebarco, tipobarco, capacidadeteu, max(idbarco) AS idbarco FROM d_ship GROUP BY 1, 2, 3) i
  ON i.nomebarco = k.nomebarco AND i.tipobarco = k.tipobarco AND i.capacidadeteu = k.cap"""
FEED_DRIVERS = STAR + "SELECT * FROM dr_new"
FEED_SHIPS = STAR + "SELECT * FROM sh_new"
FEED_ORIGINS = STAR + "SELECT * FROM o_new"
FEED_ORIGINS_AS_WRITTEN = STAR_AS_WRITTEN + "SELECT idorigem, nomeporto, pais, ficheiro FROM o_new"
FEED_DATES = STAR + "SELECT * FROM dt_new"
FEED_FACTS = STAR + f"SELECT {_FACT_COLS} FROM feed_viagens"
DEFAULT_MEMBERS = STAR + """
SELECT 'empresabarco' AS dimension, id AS member_id, 'Empresa Desconhecida' AS name, 'N/A' AS pais,
       'N/A' AS email FROM c_default WHERE id IS NOT NULL AND NOT present
UNION ALL
SELECT 'tipoviagem', id, 'Viagem CSV', NULL, NULL FROM t_default WHERE id IS NOT NULL AND NOT present"""
LOAD_COUNTS = STAR + """
SELECT 'barco' AS name, count(*) AS rows FROM d_ship
UNION ALL SELECT 'localizacao', count(*) FROM d_origin
UNION ALL SELECT 'empresa', count(*) FROM d_company
UNION ALL SELECT 'condutor', count(*) FROM d_driver
UNION ALL SELECT 'tipo_viagem', count(*) FROM d_type
UNION ALL SELECT 'tempo', count(*) FROM d_date
UNION ALL SELECT 'fact_erp', count(*) FROM erp_viagens
UNION ALL SELECT 'fact_feed', count(*) FROM feed_viagens
UNION ALL SELECT 'rejected_files', count(DISTINCT ficheiro) FROM rejects"""

# ------------------------------------------------------------ mart and cube

LOAD_FEED = STAR + f"SELECT {_FACT_COLS} FROM s_viagens"
BUILD_MART_AS_WRITTEN = STAR_AS_WRITTEN + f"SELECT {_FACT_COLS} FROM s_viagens"
MART_SCAN = STAR + """
SELECT 'tempo' AS mart_table, count(*) AS rows, max(idtempo) AS max_id FROM s_tempo
UNION ALL SELECT 'localizacaoorigem', count(*), max(idorigem) FROM s_origem
UNION ALL SELECT 'barco', count(*), max(idbarco) FROM s_barco
UNION ALL SELECT 'condutor', count(*), max(idcondutor) FROM s_condutor
UNION ALL SELECT 'empresabarco', count(*), max(idempresabarco) FROM s_empresa
UNION ALL SELECT 'tipoviagem', count(*), max(idtipoviagem) FROM s_tipo
UNION ALL SELECT 'viagens', count(*), max(idviagens) FROM s_viagens"""
PUBLISH_MART = STAR + """
SELECT 'tempo' AS mart_table, count(*) AS rows, 6 AS cols FROM s_tempo
UNION ALL SELECT 'localizacaoorigem', count(*), 3 FROM s_origem
UNION ALL SELECT 'barco', count(*), 6 FROM s_barco
UNION ALL SELECT 'condutor', count(*), 5 FROM s_condutor
UNION ALL SELECT 'empresabarco', count(*), 4 FROM s_empresa
UNION ALL SELECT 'tipoviagem', count(*), 2 FROM s_tipo
UNION ALL SELECT 'viagens', count(*), 12 FROM s_viagens"""

_JOINED = """s_viagens f
JOIN s_tempo t ON t.idtempo = f.tempo_idtempo
JOIN s_origem o ON o.idorigem = f.localizacaoorigem_idorigem
JOIN s_tipo ty ON ty.idtipoviagem = f.tipoviagem_idtipoviagem
JOIN s_empresa e ON e.idempresabarco = f.empresabarco_idempresabarco
JOIN s_condutor c ON c.idcondutor = f.condutor_idcondutor
JOIN s_barco b ON b.idbarco = f.barco_idbarco"""

STAR_JOIN = STAR + f"""
SELECT f.idviagens, CAST(f.receitataxas AS DECIMAL(10,2)) AS receitataxas, f.numcontentores,
       CAST(f.teutotal AS DECIMAL(10,2)) AS teutotal, f.contagemviagens, f.numdias,
       t.datacompleta, t.ano, t.semestre, t.mes, t.dia, o.nomeporto, o.pais, ty.descricaotipoviagem,
       e.nomeempresabarco, c.nomecondutor, c.sexo, b.nomebarco
FROM {_JOINED}"""
CUBE_TOTALS = STAR + f"SELECT {_MEASURES} FROM s_viagens"
CUBE_BY = STAR + f"""
SELECT t.ano, t.mes, o.pais, {_MEASURES}
FROM s_viagens f JOIN s_tempo t ON t.idtempo = f.tempo_idtempo
JOIN s_origem o ON o.idorigem = f.localizacaoorigem_idorigem GROUP BY 1, 2, 3"""
CUBE_SLICE = STAR + f"""
SELECT ty.descricaotipoviagem, o.idorigem, o.nomeporto, {_MEASURES}
FROM s_viagens f JOIN s_tempo t ON t.idtempo = f.tempo_idtempo
JOIN s_origem o ON o.idorigem = f.localizacaoorigem_idorigem
JOIN s_tipo ty ON ty.idtipoviagem = f.tipoviagem_idtipoviagem
WHERE t.ano = 2019 AND ty.descricaotipoviagem IN ('Comercial', 'Viagem CSV')
GROUP BY 1, 2, 3"""
CUBE_SUBTOTALS = STAR + f"""
SELECT t.ano, t.semestre, t.mes, 0 AS level, {_MEASURES}
FROM s_viagens f JOIN s_tempo t ON t.idtempo = f.tempo_idtempo GROUP BY 1, 2, 3
UNION ALL
SELECT t.ano, t.semestre, NULL, 1, {_MEASURES}
FROM s_viagens f JOIN s_tempo t ON t.idtempo = f.tempo_idtempo GROUP BY 1, 2
UNION ALL
SELECT t.ano, NULL, NULL, 2, {_MEASURES}
FROM s_viagens f JOIN s_tempo t ON t.idtempo = f.tempo_idtempo GROUP BY 1
UNION ALL
SELECT NULL, NULL, NULL, 3, {_MEASURES}
FROM s_viagens f JOIN s_tempo t ON t.idtempo = f.tempo_idtempo"""
CUBE_MEMBERS = STAR + """
SELECT m.pais, CAST(row_number() OVER (ORDER BY m.pais NULLS FIRST) AS INTEGER) AS member_order,
       (SELECT count(*) FROM s_viagens f JOIN s_origem o ON o.idorigem = f.localizacaoorigem_idorigem
        WHERE o.pais IS NOT DISTINCT FROM m.pais) AS facts
FROM (SELECT DISTINCT pais FROM s_origem) m"""
KPI_REVENUE_BY_ORIGIN_COUNTRY = STAR + """
SELECT o.pais, count(*) AS voyages, CAST(sum(f.receitataxas) AS DECIMAL(20,2)) AS revenue
FROM s_viagens f JOIN s_origem o ON o.idorigem = f.localizacaoorigem_idorigem GROUP BY 1"""
KPI_TRIP_DURATION = STAR + """
SELECT o.idorigem, o.nomeporto, t.ano, count(*) AS voyages, CAST(sum(f.numdias) AS BIGINT) AS total_days,
       sum(f.numdias) / count(*) AS mean_days, min(f.numdias) AS min_days, max(f.numdias) AS max_days
FROM s_viagens f JOIN s_origem o ON o.idorigem = f.localizacaoorigem_idorigem
JOIN s_tempo t ON t.idtempo = f.tempo_idtempo GROUP BY 1, 2, 3"""
KPI_FLEET_RESOURCES = STAR + """
SELECT 'empresabarco' AS level, empresabarco_idempresabarco AS member_id, count(*) AS voyages,
       CAST(sum(numdias) AS BIGINT) AS days, CAST(sum(numcontentores) AS BIGINT) AS containers,
       CAST(sum(teutotal) AS DECIMAL(20,2)) AS weight FROM s_viagens GROUP BY 2
UNION ALL
SELECT 'barco', barco_idbarco, count(*), sum(numdias), sum(numcontentores), sum(teutotal)
FROM s_viagens GROUP BY 2
UNION ALL
SELECT 'condutor', condutor_idcondutor, count(*), sum(numdias), sum(numcontentores), sum(teutotal)
FROM s_viagens GROUP BY 2"""
KPI_FINANCE_BY_VOYAGE_TYPE = STAR + """
SELECT ty.idtipoviagem, ty.descricaotipoviagem, count(f.idviagens) AS voyages,
       CAST(coalesce(sum(f.receitataxas), 0) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN count(f.idviagens) > 0 THEN CAST(sum(f.receitataxas) AS DOUBLE) / count(f.idviagens) END
         AS revenue_per_voyage
FROM s_tipo ty LEFT JOIN s_viagens f ON f.tipoviagem_idtipoviagem = ty.idtipoviagem GROUP BY 1, 2"""

_EXTRA_STAR = STAR.rstrip() + """,
x_viagens AS (
  SELECT (SELECT max(idviagens) FROM s_viagens) + row_number() OVER () AS idviagens, * FROM viagens_extra),
a_viagens AS (
  SELECT * FROM s_viagens
  UNION ALL
  SELECT idviagens, receitataxas, numcontentores, teutotal, contagemviagens, numdias, tempo_idtempo,
         localizacaoorigem_idorigem, tipoviagem_idtipoviagem, empresabarco_idempresabarco, condutor_idcondutor,
         barco_idbarco FROM x_viagens)
"""
CHECK_FOREIGN_KEYS = _EXTRA_STAR + """
SELECT 'tempo_idtempo' AS fk_column, tempo_idtempo AS missing_id, count(*) AS facts FROM a_viagens
WHERE tempo_idtempo IS NOT NULL AND tempo_idtempo NOT IN (SELECT idtempo FROM s_tempo) GROUP BY 2
UNION ALL SELECT 'localizacaoorigem_idorigem', localizacaoorigem_idorigem, count(*) FROM a_viagens
WHERE localizacaoorigem_idorigem IS NOT NULL AND localizacaoorigem_idorigem NOT IN (SELECT idorigem FROM s_origem)
GROUP BY 2
UNION ALL SELECT 'tipoviagem_idtipoviagem', tipoviagem_idtipoviagem, count(*) FROM a_viagens
WHERE tipoviagem_idtipoviagem IS NOT NULL AND tipoviagem_idtipoviagem NOT IN (SELECT idtipoviagem FROM s_tipo)
GROUP BY 2
UNION ALL SELECT 'empresabarco_idempresabarco', empresabarco_idempresabarco, count(*) FROM a_viagens
WHERE empresabarco_idempresabarco IS NOT NULL
  AND empresabarco_idempresabarco NOT IN (SELECT idempresabarco FROM s_empresa) GROUP BY 2
UNION ALL SELECT 'condutor_idcondutor', condutor_idcondutor, count(*) FROM a_viagens
WHERE condutor_idcondutor IS NOT NULL AND condutor_idcondutor NOT IN (SELECT idcondutor FROM s_condutor) GROUP BY 2
UNION ALL SELECT 'barco_idbarco', barco_idbarco, count(*) FROM a_viagens
WHERE barco_idbarco IS NOT NULL AND barco_idbarco NOT IN (SELECT idbarco FROM s_barco) GROUP BY 2"""
CHECK_NOT_NULL = _EXTRA_STAR + """
SELECT 'tempo' AS mart_table, 'idtempo' AS key_column, count(*) FILTER (WHERE idtempo IS NULL) AS null_rows
FROM s_tempo
UNION ALL SELECT 'localizacaoorigem', 'idorigem', count(*) FILTER (WHERE idorigem IS NULL) FROM s_origem
UNION ALL SELECT 'barco', 'idbarco', count(*) FILTER (WHERE idbarco IS NULL) FROM s_barco
UNION ALL SELECT 'condutor', 'idcondutor', count(*) FILTER (WHERE idcondutor IS NULL) FROM s_condutor
UNION ALL SELECT 'empresabarco', 'idempresabarco', count(*) FILTER (WHERE idempresabarco IS NULL) FROM s_empresa
UNION ALL SELECT 'tipoviagem', 'idtipoviagem', count(*) FILTER (WHERE idtipoviagem IS NULL) FROM s_tipo
UNION ALL SELECT 'viagens', 'idviagens', count(*) FILTER (WHERE idviagens IS NULL) FROM a_viagens
UNION ALL SELECT 'viagens', 'tempo_idtempo', count(*) FILTER (WHERE tempo_idtempo IS NULL) FROM a_viagens
UNION ALL SELECT 'viagens', 'localizacaoorigem_idorigem', count(*) FILTER (WHERE localizacaoorigem_idorigem IS NULL)
FROM a_viagens
UNION ALL SELECT 'viagens', 'tipoviagem_idtipoviagem', count(*) FILTER (WHERE tipoviagem_idtipoviagem IS NULL)
FROM a_viagens
UNION ALL SELECT 'viagens', 'empresabarco_idempresabarco',
  count(*) FILTER (WHERE empresabarco_idempresabarco IS NULL) FROM a_viagens
UNION ALL SELECT 'viagens', 'condutor_idcondutor', count(*) FILTER (WHERE condutor_idcondutor IS NULL) FROM a_viagens
UNION ALL SELECT 'viagens', 'barco_idbarco', count(*) FILTER (WHERE barco_idbarco IS NULL) FROM a_viagens"""

# Width limits of the mart's text columns and the bound of its DECIMAL(10,2) columns.
_CHAR_LIMITS = [("localizacaoorigem", "s_origem", "idorigem", "nomeporto", 60),
                ("localizacaoorigem", "s_origem", "idorigem", "pais", 16),
                ("barco", "s_barco", "idbarco", "nomebarco", 20),
                ("barco", "s_barco", "idbarco", "paisbarco", 16),
                ("barco", "s_barco", "idbarco", "tipobarco", 19),
                ("condutor", "s_condutor", "idcondutor", "nomecondutor", 27),
                ("condutor", "s_condutor", "idcondutor", "sexo", 3),
                ("condutor", "s_condutor", "idcondutor", "tipocertificado", 18),
                ("empresabarco", "s_empresa", "idempresabarco", "nomeempresabarco", 20),
                ("empresabarco", "s_empresa", "idempresabarco", "paisempresa", 18),
                ("empresabarco", "s_empresa", "idempresabarco", "emailempresa", 33),
                ("tipoviagem", "s_tipo", "idtipoviagem", "descricaotipoviagem", 13)]
_DECIMAL_LIMITS = [("barco", "s_barco", "idbarco", "tamanhobarco"),
                   ("viagens", "a_viagens", "idviagens", "receitataxas"),
                   ("viagens", "a_viagens", "idviagens", "teutotal")]
CHECK_COLUMN_LIMITS = _EXTRA_STAR + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS mart_table, '{c}' AS column_name, {k} AS row_id, CAST({c} AS VARCHAR) AS value "
     f"FROM {v} WHERE length({c}) > {n}" for t, v, k, c, n in _CHAR_LIMITS]
    + [f"SELECT '{t}', '{c}', {k}, CAST({c} AS VARCHAR) FROM {v} WHERE abs({c}) >= 100000000"
       for t, v, k, c in _DECIMAL_LIMITS])
CHECK_UNIQUE_KEYS = _EXTRA_STAR + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS mart_table, {k} AS id, count(*) AS occurrences FROM {v} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, v, k in [("tempo", "s_tempo", "idtempo"), ("localizacaoorigem", "s_origem", "idorigem"),
                    ("barco", "s_barco", "idbarco"), ("condutor", "s_condutor", "idcondutor"),
                    ("empresabarco", "s_empresa", "idempresabarco"), ("tipoviagem", "s_tipo", "idtipoviagem"),
                    ("viagens", "a_viagens", "idviagens")])
UPDATE_MEMBERS = STAR + """
SELECT s.idcondutor,
       CASE WHEN d.idcondutor IS NOT NULL THEN d.nomecondutor ELSE s.nomecondutor END AS nomecondutor,
       CASE WHEN d.idcondutor IS NOT NULL THEN d.idadecondutor ELSE s.idadecondutor END AS idadecondutor,
       s.sexo,
       CASE WHEN d.idcondutor IS NOT NULL THEN d.tipocertificado ELSE s.tipocertificado END AS tipocertificado
FROM s_condutor s LEFT JOIN d_driver d ON d.idcondutor = s.idcondutor"""
UPSERT_DIMENSION = STAR + """
SELECT * FROM d_ship
UNION ALL
SELECT * FROM s_barco WHERE idbarco NOT IN (SELECT idbarco FROM d_ship)"""

_EXTRA_ORDER = ", ".join(f"{c} NULLS FIRST" for c in (
    "receitataxas", "numcontentores", "teutotal", "contagemviagens", "numdias", "tempo_idtempo",
    "localizacaoorigem_idorigem", "tipoviagem_idtipoviagem", "empresabarco_idempresabarco", "condutor_idcondutor",
    "barco_idbarco"))
BUILD_MART = _EXTRA_STAR.replace("OVER ()", f"OVER (ORDER BY {_EXTRA_ORDER})") + f"SELECT {_FACT_COLS} FROM a_viagens"
APPEND_EXTRA_FACTS = BUILD_MART.replace(f"SELECT {_FACT_COLS} FROM a_viagens", f"""
SELECT {_FACT_COLS},
       tempo_idtempo NOT IN (SELECT idtempo FROM s_tempo)
       OR localizacaoorigem_idorigem NOT IN (SELECT idorigem FROM s_origem)
       OR tipoviagem_idtipoviagem NOT IN (SELECT idtipoviagem FROM s_tipo)
       OR empresabarco_idempresabarco NOT IN (SELECT idempresabarco FROM s_empresa)
       OR condutor_idcondutor NOT IN (SELECT idcondutor FROM s_condutor)
       OR barco_idbarco NOT IN (SELECT idbarco FROM s_barco) AS orphan
FROM x_viagens""")
QUARANTINE_REPORT = STAR + """
SELECT ficheiro, reason, count(*) AS reject_rows, min(linha) AS first_linha, arg_min(value, linha) AS first_value
FROM rejects GROUP BY 1, 2"""
DOUBLE_COUNTED_VOYAGES = STAR + f"""
SELECT t.datacompleta, o.nomeporto, b.nomebarco, c.nomecondutor, count(*) AS facts,
       count(*) FILTER (WHERE idviagens <= (SELECT count(*) FROM erp_viagens)) AS erp_facts,
       count(*) FILTER (WHERE idviagens > (SELECT count(*) FROM erp_viagens)) AS feed_facts,
       CAST(sum(receitataxas) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(receitataxas) - max(receitataxas) AS DECIMAL(20,2)) AS surplus
FROM {_JOINED}
WHERE o.nomeporto IS NOT NULL AND b.nomebarco IS NOT NULL AND c.nomecondutor IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""
KPI_FLEET_UTILISATION = STAR + """,
days AS (
  SELECT f.barco_idbarco, unnest(generate_series(t.datacompleta - f.numdias + 1, t.datacompleta, INTERVAL 1 DAY)) AS day
  FROM s_viagens f JOIN s_tempo t ON t.idtempo = f.tempo_idtempo WHERE f.numdias > 0)
SELECT barco_idbarco, CAST(year(day) AS INTEGER) AS ano, CAST(count(DISTINCT day) AS INTEGER) AS days_at_sea,
       count(*) AS voyage_days,
       count(DISTINCT day) / (make_date(year(day) + 1, 1, 1) - make_date(year(day), 1, 1)) AS utilisation
FROM days GROUP BY barco_idbarco, year(day)"""


def _kept(table: str, key: str, columns: str) -> str:
    return f"(SELECT {key} AS id, max({key}) OVER (PARTITION BY {columns}) AS kept FROM {table})"


MERGE_DUPLICATE_MEMBERS = STAR + f"""
SELECT idviagens, CAST(receitataxas AS DECIMAL(10,2)) AS receitataxas, numcontentores,
       CAST(teutotal AS DECIMAL(10,2)) AS teutotal, contagemviagens, numdias, tempo_idtempo, o.kept,
       tipoviagem_idtipoviagem, e.kept, c.kept, b.kept
FROM s_viagens
JOIN {_kept("s_origem", "idorigem", "nomeporto, pais")} o ON o.id = localizacaoorigem_idorigem
JOIN {_kept("s_empresa", "idempresabarco", "nomeempresabarco, paisempresa, emailempresa")} e
  ON e.id = empresabarco_idempresabarco
JOIN {_kept("s_condutor", "idcondutor", "nomecondutor, idadecondutor, sexo, tipocertificado")} c
  ON c.id = condutor_idcondutor
JOIN {_kept("s_barco", "idbarco", "nomebarco, tipobarco, capacidadeteu")} b ON b.id = barco_idbarco"""
SOURCE_RECONCILIATION = ERP.rstrip() + """,
child_rows AS (
  SELECT 'taxas' AS source, viagem_idviagem AS voyage, valor AS amount FROM taxas
  UNION ALL SELECT 'contentores', viagem_idviagem, pesocontentor FROM contentores),
judged AS (
  SELECT c.*, CASE
    WHEN voyage IS NULL THEN 'no voyage'
    WHEN voyage NOT IN (SELECT idviagem FROM viagem) THEN 'unknown voyage'
    WHEN v.localizacao_idlocalizacao1 IS NULL OR v.localizacao_idlocalizacao1 NOT IN (
      SELECT idlocalizacao FROM localizacao WHERE contains(lower(cidade), 'figfoz') AND lower(pais) = 'portugal')
      THEN 'elsewhere'
    WHEN voyage NOT IN (SELECT idviagem FROM qual) THEN 'not completed'
    WHEN voyage NOT IN (SELECT idviagem FROM vcomp) THEN 'unknown ship'
    ELSE 'loaded' END AS outcome
  FROM child_rows c LEFT JOIN viagem v ON v.idviagem = c.voyage),
loaded AS (
  SELECT CAST(sum(receita_eur) AS DECIMAL(22,2)) AS revenue, CAST(sum(peso_total) AS DECIMAL(22,2)) AS weight
  FROM measures WHERE idviagem IN (SELECT idviagem FROM vcomp))
SELECT source, outcome, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount,
       CAST(CASE WHEN outcome <> 'loaded' THEN 0 WHEN source = 'taxas' THEN (SELECT revenue FROM loaded)
            ELSE (SELECT weight FROM loaded) END AS DECIMAL(22,2)) AS mart_amount
FROM judged GROUP BY 1, 2"""

EXPECTED_ARRIVALS = ERP + """,
past AS (SELECT localizacao_idlocalizacao AS o, datachegada - datapartida AS days FROM qual WHERE datachegada >= datapartida),
by_origin AS (SELECT o, count(*) AS n, quantile_disc(days, 0.5) AS med FROM past WHERE o IS NOT NULL GROUP BY o),
overall AS (SELECT count(*) AS n, quantile_disc(days, 0.5) AS med FROM past)
SELECT v.idviagem, barco_idbarco, localizacao_idlocalizacao, datapartida, coalesce(b.n, a.n) AS trips,
       CAST(coalesce(b.med, a.med) AS INTEGER) AS expected_days,
       datapartida + CAST(coalesce(b.med, a.med) AS INTEGER) AS expected_arrival,
       (SELECT count(*) FROM contentores c WHERE c.viagem_idviagem = v.idviagem) AS containers,
       (SELECT coalesce(sum(pesocontentor), 0) FROM contentores c WHERE c.viagem_idviagem = v.idviagem) AS weight
FROM viagem v CROSS JOIN overall a LEFT JOIN by_origin b ON b.o = v.localizacao_idlocalizacao
WHERE lower(status) = 'em curso' AND datapartida IS NOT NULL AND datachegada IS NULL
  AND localizacao_idlocalizacao1 IN (SELECT idlocalizacao FROM port)"""

LINK_DRIVERS = STAR + """,
m AS (
  SELECT idcondutor, upper(sexo) AS sex, idadecondutor AS age,
         replace(strip_accents(lower(nomecondutor)), ' ', '') AS name,
         replace(strip_accents(lower(tipocertificado)), ' ', '') AS cert,
         (SELECT count(*) FROM s_viagens f WHERE f.condutor_idcondutor = c.idcondutor) AS n
  FROM s_condutor c),
k AS (SELECT *, CASE WHEN age IS NULL OR coalesce(name, '') = '' OR coalesce(cert, '') = '' THEN idcondutor END AS alone FROM m),
p AS (
  SELECT *, CASE WHEN bool_or(sex = 'M') OVER w AND bool_or(sex = 'F') OVER w
                 THEN CASE WHEN sex IN ('M', 'F') THEN sex ELSE 'U' END END AS part
  FROM k WINDOW w AS (PARTITION BY name, age, cert, alone))
SELECT idcondutor, min(idcondutor) OVER q AS person_id, count(*) OVER q AS members, CAST(sum(n) OVER q AS BIGINT) AS voyages
FROM p WINDOW q AS (PARTITION BY name, age, cert, alone, part)"""
