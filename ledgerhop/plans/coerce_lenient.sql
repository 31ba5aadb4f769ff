-- Third parties fitted into their MySQL column widths and integer ranges, with the changed columns.
WITH w AS (SELECT column_name, character_maximum_length FROM source_columns
           WHERE source_dialect = 'mysql' AND table_name = 'llx_societe')
SELECT rowid,
       CASE WHEN length(nom) > (SELECT character_maximum_length FROM w WHERE column_name = 'nom') THEN substring(nom, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'nom')) ELSE nom END AS nom,
       CASE WHEN length(name_alias) > (SELECT character_maximum_length FROM w WHERE column_name = 'name_alias') THEN substring(name_alias, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'name_alias')) ELSE name_alias END AS name_alias,
       CASE WHEN entity > 2147483647 THEN 2147483647 WHEN entity < -2147483648 THEN -2147483648 ELSE entity END AS entity,
       CASE WHEN status > 127 THEN 127 WHEN status < -128 THEN -128 ELSE status END AS status,
       CASE WHEN client > 127 THEN 127 WHEN client < -128 THEN -128 ELSE client END AS client,
       CASE WHEN fournisseur > 127 THEN 127 WHEN fournisseur < -128 THEN -128 ELSE fournisseur END AS fournisseur,
       CASE WHEN length(code_client) > (SELECT character_maximum_length FROM w WHERE column_name = 'code_client') THEN substring(code_client, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'code_client')) ELSE code_client END AS code_client,
       CASE WHEN length(code_fournisseur) > (SELECT character_maximum_length FROM w WHERE column_name = 'code_fournisseur') THEN substring(code_fournisseur, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'code_fournisseur')) ELSE code_fournisseur END AS code_fournisseur,
       CASE WHEN length(code_compta_fournisseur) > (SELECT character_maximum_length FROM w WHERE column_name = 'code_compta_fournisseur') THEN substring(code_compta_fournisseur, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'code_compta_fournisseur')) ELSE code_compta_fournisseur END AS code_compta_fournisseur,
       CASE WHEN length(address) > (SELECT character_maximum_length FROM w WHERE column_name = 'address') THEN substring(address, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'address')) ELSE address END AS address,
       CASE WHEN length(zip) > (SELECT character_maximum_length FROM w WHERE column_name = 'zip') THEN substring(zip, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'zip')) ELSE zip END AS zip,
       CASE WHEN length(town) > (SELECT character_maximum_length FROM w WHERE column_name = 'town') THEN substring(town, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'town')) ELSE town END AS town,
       fk_pays,
       CASE WHEN length(phone) > (SELECT character_maximum_length FROM w WHERE column_name = 'phone') THEN substring(phone, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'phone')) ELSE phone END AS phone,
       CASE WHEN length(email) > (SELECT character_maximum_length FROM w WHERE column_name = 'email') THEN substring(email, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'email')) ELSE email END AS email,
       CASE WHEN length(tva_intra) > (SELECT character_maximum_length FROM w WHERE column_name = 'tva_intra') THEN substring(tva_intra, 1, (SELECT character_maximum_length FROM w WHERE column_name = 'tva_intra')) ELSE tva_intra END AS tva_intra,
       datec,
       tms,
       list_filter([CASE WHEN length(nom) > (SELECT character_maximum_length FROM w WHERE column_name = 'nom') THEN 'nom' END,
                   CASE WHEN length(name_alias) > (SELECT character_maximum_length FROM w WHERE column_name = 'name_alias') THEN 'name_alias' END,
                   CASE WHEN entity > 2147483647 OR entity < -2147483648 THEN 'entity' END,
                   CASE WHEN status > 127 OR status < -128 THEN 'status' END,
                   CASE WHEN client > 127 OR client < -128 THEN 'client' END,
                   CASE WHEN fournisseur > 127 OR fournisseur < -128 THEN 'fournisseur' END,
                   CASE WHEN length(code_client) > (SELECT character_maximum_length FROM w WHERE column_name = 'code_client') THEN 'code_client' END,
                   CASE WHEN length(code_fournisseur) > (SELECT character_maximum_length FROM w WHERE column_name = 'code_fournisseur') THEN 'code_fournisseur' END,
                   CASE WHEN length(code_compta_fournisseur) > (SELECT character_maximum_length FROM w WHERE column_name = 'code_compta_fournisseur') THEN 'code_compta_fournisseur' END,
                   CASE WHEN length(address) > (SELECT character_maximum_length FROM w WHERE column_name = 'address') THEN 'address' END,
                   CASE WHEN length(zip) > (SELECT character_maximum_length FROM w WHERE column_name = 'zip') THEN 'zip' END,
                   CASE WHEN length(town) > (SELECT character_maximum_length FROM w WHERE column_name = 'town') THEN 'town' END,
                   CASE WHEN length(phone) > (SELECT character_maximum_length FROM w WHERE column_name = 'phone') THEN 'phone' END,
                   CASE WHEN length(email) > (SELECT character_maximum_length FROM w WHERE column_name = 'email') THEN 'email' END,
                   CASE WHEN length(tva_intra) > (SELECT character_maximum_length FROM w WHERE column_name = 'tva_intra') THEN 'tva_intra' END], lambda x: x IS NOT NULL) AS changed_columns
FROM llx_societe
