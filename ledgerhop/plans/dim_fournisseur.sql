-- Supplier dimension with country and status labels.
SELECT s.rowid AS fournisseur_id, s.nom AS nom_fournisseur, s.code_fournisseur,
       s.code_compta_fournisseur AS code_compta, s.address AS adresse, s.zip AS code_postal,
       s.town AS ville, c.label AS pays, c.code AS code_pays, s.phone AS telephone, s.email, s.tva_intra,
       CASE s.status WHEN 0 THEN 'Fermé' WHEN 1 THEN 'Actif' ELSE 'Inconnu' END AS statut,
       CASE WHEN s.datec > TIMESTAMP '1900-01-01 00:00:00' THEN CAST(s.datec AS DATE) END AS date_creation
FROM llx_societe s
LEFT JOIN llx_c_country c ON s.fk_pays = c.rowid
WHERE s.fournisseur = 1
