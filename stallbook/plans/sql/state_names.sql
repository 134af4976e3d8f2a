-- Brazil's 27 federative units by code, with their unaccented names.
SELECT * FROM (VALUES
    ('AC', 'Acre'), ('AL', 'Alagoas'), ('AM', 'Amazonas'), ('AP', 'Amapa'), ('BA', 'Bahia'),
    ('CE', 'Ceara'), ('DF', 'Distrito Federal'), ('ES', 'Espirito Santo'), ('GO', 'Goias'),
    ('MA', 'Maranhao'), ('MG', 'Minas Gerais'), ('MS', 'Mato Grosso do Sul'),
    ('MT', 'Mato Grosso'), ('PA', 'Para'), ('PB', 'Paraiba'), ('PE', 'Pernambuco'),
    ('PI', 'Piaui'), ('PR', 'Parana'), ('RJ', 'Rio de Janeiro'), ('RN', 'Rio Grande do Norte'),
    ('RO', 'Rondonia'), ('RR', 'Roraima'), ('RS', 'Rio Grande do Sul'), ('SC', 'Santa Catarina'),
    ('SE', 'Sergipe'), ('SP', 'Sao Paulo'), ('TO', 'Tocantins')
) AS states (seller_state, state_name)
