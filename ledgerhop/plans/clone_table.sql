-- Invoice headers read back from the archive: the stored rows unchanged.
SELECT * FROM llx_facture
